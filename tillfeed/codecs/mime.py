"""Parse a raw MIME message into headers, a body and attachments."""

from __future__ import annotations

from email import message_from_bytes, policy
from email.message import Message
from typing import NamedTuple


class Mail(NamedTuple):
    sender: str = ""
    reply_to: str = ""
    subject: str = ""
    body: str = ""
    attachments: tuple[tuple[str, bytes | None], ...] = ()
    error: str | None = None


class _RawHeaderPolicy(policy.Compat32):
    """Returns headers as unfolded text, which is many times faster than parsing them."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        return _sanitize_utf8(value.replace("\r", "").replace("\n", ""))


class _OpaqueMessagePart(Message):
    """Treats an attached message as an opaque file, so the parser does not recurse into it."""

    def get_content_type(self) -> str:
        declared_type = super().get_content_type()
        return (
            "application/octet-stream"
            if declared_type.startswith("message/")
            else declared_type
        )


def decode_mail(content: bytes, with_content: bool = True) -> Mail:
    """Decode a message. On failure, return an empty ``Mail`` with ``error`` set."""
    try:
        return _decode_message(
            message_from_bytes(content, _OpaqueMessagePart, policy=_RawHeaderPolicy()),
            with_content,
        )
    except Exception as error:
        return Mail(error=ascii(error))


def _decode_message(message: Message, with_content: bool) -> Mail:
    bodies: dict[str, Message] = {}
    attachments = []
    for part in message.walk():
        if part.is_multipart():
            continue
        name = _decode_encoded_words(part.get_filename(""))
        if not name and part.get_content_disposition() != "attachment":
            bodies.setdefault(part.get_content_type(), part)
        elif name and (data := part.get_payload(decode=True)):
            attachments.append((name, data if with_content else None))
    body = bodies.get("text/plain", bodies.get("text/html"))
    headers = (
        _decode_encoded_words(message.get(name, ""))
        for name in ("From", "Reply-To", "Subject")
    )
    return Mail(
        *headers, "" if body is None else _extract_body_text(body), tuple(attachments)
    )


def _extract_body_text(part: Message) -> str:
    data = part.get_payload(decode=True) or b""
    try:
        text = data.decode(part.get_content_charset("ascii"), "replace")
    except (LookupError, ValueError):
        text = data.decode("utf-8", "replace")
    return _sanitize_utf8(text).replace("\r\n", "\n")


def _decode_encoded_words(value: str) -> str:
    """Decode ``=?charset?...?=`` encoded words, leaving the rest of the header unchanged."""
    if "=?" in value:
        value = str(policy.default.header_factory("Comments", value))
    return _sanitize_utf8(value)


def _sanitize_utf8(text: str) -> str:
    """Decode surrogate-escaped bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    if text.isascii():
        return text
    try:
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
