"""DataFrame transformations for the feed pipeline. None of them writes an output table."""
