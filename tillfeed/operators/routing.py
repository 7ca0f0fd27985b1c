"""Identify each message's vendor and which of its attachments are feeds.

The vendor rules are a literal in the query plan and attachments stay nested in their message row,
so routing needs no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.functions.notices import extract_report_name, is_notification
from tillfeed.functions.text import contains_any
from tillfeed.operators.rules import RULE_LIST_KEYS
from tillfeed.settings import Settings
from tillfeed.sources.mail import TEXT_FIELDS

EMPTY_EMAIL = "empty_email"
NO_SENDER = "no_sender"
REPORT_READY = "report_ready"
REPORT_NAME_MISSING = "report_name_missing"
UNKNOWN_VENDOR = "unknown_vendor"
PROCESSED = "processed"

# A sender address match is a stronger signal than a keyword, which scores 1 per matching field.
ADDRESS_POINTS = 3
# In the journal, the message row sorts before its attachment rows.
MESSAGE_POSITION = -1


def with_scores(messages: DataFrame, settings: Settings) -> DataFrame:
    """Add ``scores``, an array of ``(vendor, score)`` in the order of ``settings.feeds``."""
    rules = typed_literal(
        [
            {
                "vendor": feed.vendor,
                **{key: getattr(feed, key) for key in RULE_LIST_KEYS},
            }
            for feed in settings.feeds
        ],
        f"array<struct<vendor:string,{','.join(f'{key}:array<string>' for key in RULE_LIST_KEYS)}>>",
    )
    texts = F.concat(F.array(*TEXT_FIELDS), F.col("attachments.file_name"))
    scores = F.transform(
        rules,
        lambda rule: F.struct(rule.vendor.alias("vendor"), _score(rule).alias("score")),
    )
    return (
        messages.withColumn("texts", F.transform(texts, lambda text: F.lower(text)))
        .withColumn("scores", scores)
        .drop("texts")
    )


def route_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Add each message's ``status``, and its ``vendor`` and ``score`` or its ``report_name``."""
    if not settings.feeds:
        raise ValueError("there are no vendor rules")
    is_from_notifier = is_notification("sender", settings.notifier)
    status = (
        F.when(F.col("is_empty"), EMPTY_EMAIL)
        .when(F.col("sender") == "", NO_SENDER)
        .when(F.col("report_name").isNotNull(), REPORT_READY)
        .when(is_from_notifier, REPORT_NAME_MISSING)
        .when(F.col("score") == 0, UNKNOWN_VENDOR)
        .otherwise(PROCESSED)
    )
    top_score_index = F.array_position("scores.score", F.col("score")).cast("int") - 1
    is_processed = F.col("status") == PROCESSED
    return (
        with_scores(messages, settings)
        .withColumn("score", F.array_max("scores.score"))
        .withColumn(
            "report_name", F.when(is_from_notifier, extract_report_name("body"))
        )
        .withColumn("status", status)
        .withColumn(
            "vendor", F.when(is_processed, F.get("scores.vendor", top_score_index))
        )
        .withColumn("score", F.when(is_processed, F.col("score")))
    )


def mail_journal(routed: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per message, plus one per attachment of a processed message.

    An attachment is ``wanted`` if its name matches the vendor's file filter, or if the subject
    matches the vendor's subject filter. ``content`` is null for all other attachments.
    """
    file_filter = settings.per_vendor(lambda feed: feed.file_filter, "array<string>")
    subject_filter = settings.per_vendor(
        lambda feed: feed.subject_filter, "array<string>"
    )
    wanted_flags = F.transform(
        "attachments.file_name",
        lambda name: (
            contains_any(F.lower(name), file_filter)
            | contains_any(F.lower("subject"), subject_filter)
        ),
    )
    n_attachment_rows = F.when(
        F.col("status") == PROCESSED, F.size("attachments")
    ).otherwise(0)
    attachment = F.get("attachments", F.col("position"))
    is_wanted = F.get("wanted", F.col("position"))
    return (
        routed.withColumn("wanted", wanted_flags)
        .withColumn("n_landed", F.size(F.filter("wanted", lambda flag: flag)))
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(MESSAGE_POSITION), n_attachment_rows - 1)),
        )
        .withColumns(
            {
                "file_name": attachment.file_name,
                "content": F.when(is_wanted, attachment.content),
                "wanted": is_wanted,
            }
        )
        .drop("attachments", "body", "reply_to", "is_empty")
    )


def select_message_rows(journal: DataFrame, *statuses: str) -> DataFrame:
    """Return the journal's message-level rows, optionally filtered by status."""
    message_rows = journal.filter(F.col("position") == MESSAGE_POSITION)
    return (
        message_rows.filter(F.col("status").isin(*statuses))
        if statuses
        else message_rows
    )


def find_pending_mail(mail: DataFrame, journal: DataFrame) -> DataFrame:
    """Return raw messages that are not in the journal or have attachments that failed to land.

    ``retry`` lists the positions of those attachments, and is null for a new message.
    """
    all_attempts_failed = F.min(F.col("landing_error").isNotNull()).alias("failed")
    retries = (
        journal.groupBy("object_id", "position")
        .agg(all_attempts_failed)
        .groupBy("object_id")
        .agg(F.collect_list(F.when(F.col("failed"), F.col("position"))).alias("retry"))
    )
    is_pending = F.col("retry").isNull() | (F.size("retry") > 0)
    return mail.join(retries, "object_id", "left").filter(is_pending)


def _score(rule: Column) -> Column:
    """Score a rule against ``texts``: the lower-cased ``TEXT_FIELDS``, then the attachment names."""
    texts = F.col("texts")
    sender, subject = (texts[TEXT_FIELDS.index(name)] for name in ("sender", "subject"))
    address_matches = F.size(
        F.filter(rule.from_email, lambda address: sender.contains(F.lower(address)))
    )
    keyword_matches = F.aggregate(
        rule.keywords,
        F.lit(0),
        lambda acc, keyword: acc
        + F.size(F.filter(texts, lambda text: text.contains(keyword))),
    )
    subject_match = contains_any(subject, rule.subject_filter).cast("int")
    return address_matches * ADDRESS_POINTS + keyword_matches + subject_match
