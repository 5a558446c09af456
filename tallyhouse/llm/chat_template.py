"""Chat template for rendering conversations as text and parsing them back.

    <turn role="user">What is on <image/>?</turn>
    <turn role="assistant">A cat &amp; a dog.</turn>

Text and roles are XML-escaped, so a raw ``<`` always starts a control tag and no message can close its
own turn, open another or inject an attachment placeholder.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from xml.sax.saxutils import escape, unescape

from tallyhouse.llm.chat_parts import Audio, Document, Image, Text

TRAINED_ROLE = "assistant"

_TURN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
_PLACEHOLDER = re.compile(r"<\w+/>")


class Span(NamedTuple):
    """A span of formatted text. ``n_tokens`` is ``None`` if the count must come from a tokenizer."""

    text: str
    n_tokens: int | None = None
    attachment: str | None = None
    uri: str | None = None
    has_loss: bool = False


@dataclass(frozen=True)
class Flattener:
    """Visitor that converts each part to a span and computes how many tokens each placeholder expands to.

    Images are downscaled to ``max_image_side`` and use one token per patch. Unknown image dimensions default to the
    maximum, and audio or documents of unknown length count as one frame or page.
    """

    patch_side: int = 28
    max_image_side: int = 896
    audio_frame_millis: int = 40
    tokens_per_page: int = 256

    def visit_text(self, part: Text) -> Span:
        return Span(escape(part.text))

    def visit_image(self, part: Image) -> Span:
        sides = [
            side if side and side > 0 else self.max_image_side
            for side in (part.width, part.height)
        ]
        longest_side = max(*sides, self.max_image_side)
        patch_cols, patch_rows = (
            -(-side * self.max_image_side // (longest_side * self.patch_side))
            for side in sides
        )
        return _make_placeholder_span("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: Audio) -> Span:
        return _make_placeholder_span(
            "audio", part.uri, max(-(-(part.millis or 0) // self.audio_frame_millis), 1)
        )

    def visit_document(self, part: Document) -> Span:
        return _make_placeholder_span(
            "document", part.uri, max(part.pages or 0, 1) * self.tokens_per_page
        )

    def turn(
        self, role: str, parts: Iterable[Text | Image | Audio | Document]
    ) -> Iterator[Span]:
        """Yield a turn's spans. Its start and end tags are one token each; only assistant text contributes to loss."""
        escaped_role = escape(role, {'"': "&quot;"})
        yield Span(f'<turn role="{escaped_role}">', 1)
        for part in parts:
            span = part.accept(self)
            yield span._replace(has_loss=role == TRAINED_ROLE and not span.attachment)
        yield Span("</turn>\n", 1)


def _make_placeholder_span(kind: str, uri: str | None, n_tokens: int) -> Span:
    return Span(f"<{kind}/>", n_tokens, kind, uri)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn, with attachment placeholders removed."""
    for role, content in _TURN.findall(formatted_text):
        yield unescape(role, {"&quot;": '"'}), read_text(content)


def read_text(content: str) -> str:
    return unescape(_PLACEHOLDER.sub("", content))
