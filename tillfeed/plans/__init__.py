"""Restartable pipelines that chain operators and publish every stage to a data lake.

A pipeline reads each stage back from the table it has just published. Rerunning it with the same
batch id therefore skips the published stages and resumes from there.
"""
