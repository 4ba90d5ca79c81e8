"""Stream a large XML document without loading its full tree into memory.

The standard library's pull parser is fed in chunks as the traversal requests more elements, and
each element is discarded after its end tag.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from xml.etree.ElementTree import Element, XMLPullParser

FEED_BYTES = 32 << 10


def _events(
    payload: bytes | memoryview, feed_bytes: int
) -> Iterator[tuple[str, Element]]:
    parser = XMLPullParser(("start", "end"))
    for start in range(0, len(payload), feed_bytes):
        parser.feed(payload[start : start + feed_bytes])
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


class _PullParserCursor:
    """A cursor over parser events. One event of lookahead ensures an element's text is complete."""

    def __init__(self, events: Iterator[tuple[str, Element]]):
        self._events = events
        self._upcoming = next(events)
        self.open_elements: list[Element] = []

    def advance(self) -> bool:
        """Consume the next event and return whether it is a start tag."""
        (event_type, element), self._upcoming = self._upcoming, next(self._events, None)
        if event_type == "start":
            self.open_elements.append(element)
            return True
        self.open_elements.pop()
        if self.open_elements:
            del self.open_elements[-1][0]
        return False


class PulledElement:
    """An element proxy with ``tag``, ``text`` and ``get``. Children can be iterated only once."""

    __slots__ = ("tag", "text", "get", "_cursor", "_depth")

    def __init__(self, cursor: _PullParserCursor):
        element = cursor.open_elements[-1]
        self.tag = element.tag
        self.text = element.text
        self.get = element.get
        self._cursor = cursor
        self._depth = len(cursor.open_elements)

    def __iter__(self) -> Iterator["PulledElement"]:
        cursor = self._cursor
        open_elements = self._cursor.open_elements
        while len(open_elements) >= self._depth:
            if cursor.advance() and len(open_elements) == self._depth + 1:
                yield PulledElement(cursor)


@contextmanager
def pulled_root(
    payload: bytes | memoryview, feed_bytes: int = FEED_BYTES
) -> Iterator[PulledElement]:
    """Yield the root for one pass in document order. Skipped content must still be well-formed."""
    cursor = _PullParserCursor(_events(payload, feed_bytes))
    cursor.advance()
    yield PulledElement(cursor)
    while cursor.open_elements:
        cursor.advance()
