"""Typed content parts of a chat message."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol, TypeVar

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, millis: long, pages: int>"

Result = TypeVar("Result", covariant=True)


class PartVisitor(Protocol[Result]):
    def visit_text(self, part: Text) -> Result: ...

    def visit_image(self, part: Image) -> Result: ...

    def visit_audio(self, part: Audio) -> Result: ...

    def visit_document(self, part: Document) -> Result: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor[Result]) -> Result:
        return visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor[Result]) -> Result:
        return visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    millis: int | None

    def accept(self, visitor: PartVisitor[Result]) -> Result:
        return visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor[Result]) -> Result:
        return visitor.visit_document(self)


def part_from(fields: Mapping[str, Any]) -> Text | Image | Audio | Document:
    """Convert a ``PART_SCHEMA`` struct to a typed part. An unknown type is treated as a document if it has a URI."""
    if fields["type"] == "image":
        return Image(fields["uri"], fields["width"], fields["height"])
    if fields["type"] == "audio":
        return Audio(fields["uri"], fields["millis"])
    if fields["type"] == "document" or (
        fields["type"] != "text" and fields["uri"] is not None
    ):
        return Document(fields["uri"], fields["pages"])
    return Text(fields["text"] or "")
