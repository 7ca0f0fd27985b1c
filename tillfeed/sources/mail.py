"""Parse raw email into a DataFrame of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.codecs.batches import flat_map_rows
from tillfeed.codecs.mime import decode_mail
from tillfeed.functions.paths import last_segment
from tillfeed.functions.text import stripped
from tillfeed.parallel import repartition_small_scan
from tillfeed.schemas import string_columns_ddl
from tillfeed.sources.objects import MAIL_PREFIX, under

TEXT_FIELDS = ("sender", "reply_to", "subject", "body")
_MAIL_DDL = (
    f"{string_columns_ddl(*TEXT_FIELDS)}, "
    "attachments array<struct<file_name:string,content:binary>>, decode_error string"
)


def filter_mail_objects(objects: DataFrame) -> DataFrame:
    """Return the objects under the mail prefix."""
    return repartition_small_scan(under(objects, MAIL_PREFIX), "object_id")


def parse_messages(mail_objects: DataFrame, with_content: bool = False) -> DataFrame:
    """Return one row per raw message, with its named, non-empty ``attachments`` in an array.

    Attachment bytes are included only if ``with_content`` is true. A message that cannot be decoded
    gets empty fields and a ``decode_error`` instead of failing the job.
    """
    metadata_cols = {
        "message_id": last_segment("object_key"),
        "is_empty": F.octet_length("content") == 0,
    }
    messages = flat_map_rows(
        mail_objects.withColumns(metadata_cols).drop("object_key"),
        lambda content: [decode_mail(content, with_content)],
        ["content"],
        _MAIL_DDL,
        weigh=lambda m: len(m.body)
        + sum(len(data or b"") for _, data in m.attachments),
    )
    stripped_cols = {name: stripped(name) for name in TEXT_FIELDS}
    return messages.withColumns(
        {**stripped_cols, "n_attachments": F.size("attachments")}
    )


def explode_attachments(messages: DataFrame) -> DataFrame:
    """Return one row per attachment, with its position in the message, size and SHA-256 digest."""
    content = F.col("attachment.content")
    return messages.select(
        "object_id", F.posexplode("attachments").alias("position", "attachment")
    ).select(
        "object_id",
        "position",
        "attachment.file_name",
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
    )
