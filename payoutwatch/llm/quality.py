"""Line-first quality rules: drop failing lines, then reject documents that lose too much.

Real pages mix prose with menus, legal notices and symbol noise.  Judging lines first
keeps the prose of a mixed page; a page that is mostly noise loses most of its text and
is rejected as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from payoutwatch.llm.common import map_rows, map_slices, replace_text

# Words are runs of anything but ASCII white space, which is how bytes.split() cuts UTF-8.
SPACE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"

# Whole phrases that mark a short line as boilerplate: notices anywhere in it, and invitations
# that it consists of, but for two more words.
BOILERPLATE = re.compile(
    rb"\b(?:all rights reserved|terms (?:of|and) (?:use|service|conditions)|privacy policy"
    rb"|cookie (?:policy|settings|notice)|(?:uses?|accept)(?: all)? cookies|enable javascript|powered by"
    rb"|lorem ipsum|skip to (?:main )?content|subscribe to (?:our|the) newsletter)\b"
    rb"|^\W*(?:click here|read more|sign up|log ?in|subscribe|newsletter|share (?:this|on))\b(?:\W+\w+){0,2}\W*$",
    re.IGNORECASE,
)
SEPARATORS = re.compile(rb"(?<!\S)(?:[|/>\-*]|\xc2\xb7|\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2)(?!\S)")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line rules and of the document verdict."""

    # Punctuation: share of a line's words with a symbol or doubled mark, or mean marks a word.
    max_noisy_words: float = 0.2
    # Navigation: share of a line's words that are bare separators.
    max_separators: float = 0.2
    # Boilerplate phrases count on lines of at most this many words.
    boilerplate_words: int = 25
    # Share of a document's text (white space aside) that the line rules may remove.
    max_lost: float = 0.3
    min_words: int = 10
    max_repeated_percent: int = 20


NOISY_WORD = re.compile(rb"\S*(?:[#$%&<>*]|!!|\?\?|\.{4,})\S*")


def line_fails(line: bytes, rules: QualityRules) -> str | None:
    """The rule that a line with words fails: punctuation, navigation, boilerplate or None."""
    has_mark = line.translate(None, b"#$%&<>*|") != line or b"!!" in line or b"??" in line or b"...." in line
    words = 0
    if has_mark:
        words = len(line.split())
        if sum(1 for _ in NOISY_WORD.finditer(line)) > rules.max_noisy_words * words:
            return "punctuation"
    if (b" " in line or has_mark) and SEPARATORS.search(line):
        words = words or len(line.split())
        found = len(SEPARATORS.findall(line))
        if found >= 2 and found > rules.max_separators * words:
            return "navigation"
    if len(line) < 400 and BOILERPLATE.search(line) and len(line.split()) <= rules.boilerplate_words:
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside any run of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == n:
        return 0
    first: dict = {}
    repeated = bytearray(n)
    for i, run in enumerate(runs):
        j = first.setdefault(run, i)
        if j != i:
            repeated[i] = repeated[j] = 1
    covered, end = 0, 0
    for i in range(n):
        if repeated[i]:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def measure(text: str | None, rules: QualityRules) -> tuple:
    """Counts, verdict and cleaned text of one document."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n_words = len(words)
    solid = len(raw.translate(None, SPACE))
    seen: set[bytes] = set()
    kept: list[bytes] = []
    n_duplicates = lost = 0
    for line in raw.split(b"\n"):
        if not line or line.isspace():
            kept.append(line)
            continue
        if line in seen:
            n_duplicates += 1
        else:
            seen.add(line)
        if line_fails(line, rules):
            lost += len(line.translate(None, SPACE))
        else:
            kept.append(line)
    n_repeated = repeated_words(words)
    base_failed = n_words < rules.min_words or 100 * n_repeated > rules.max_repeated_percent * n_words
    passed = not base_failed and lost <= rules.max_lost * solid
    return (
        n_words,
        len(text) - (len(raw) - len(raw.translate(None, SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        n_duplicates,
        n_repeated,
        base_failed,
        passed,
        lost / solid if solid else 0.0,
        b"\n".join(kept).decode() if lost else text,
    )


MEASURES = (
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
    ("lost_share", pa.float64()),
    ("clean_text", pa.string()),
)


def quality_report(
    documents: DataFrame, rules: QualityRules = QualityRules(), with_text: bool = False
) -> DataFrame:
    """One row per document: counts, verdict, share of text lost and, on request, the rest.

    A null text counts as empty and fails for its length, as do texts without words.
    Repeated rows are judged alike, each on its own.  Columns other than ``doc_id`` and
    ``text`` aren't read; the result holds ``doc_id`` and the columns of MEASURES.
    """
    columns = MEASURES if with_text else MEASURES[:-1]
    id_type = pa.int64() if documents.schema["doc_id"].dataType.simpleString() == "bigint" else pa.string()
    schema = pa.schema([("doc_id", id_type), *columns])

    def task(part: pa.RecordBatch) -> dict:
        rows = [measure(t, rules) for t in part.column("text").to_pylist()]
        found = dict(zip((name for name, _ in MEASURES), zip(*rows)))
        return {"doc_id": part.column("doc_id")} | {name: found[name] for name, _ in columns}

    return map_rows(documents.select("doc_id", "text"), schema, "text", task)


def clean_documents(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Documents that pass, with failing lines removed from their text.

    Returns the input's columns; ``n_chars``, where present, follows the new text.
    """
    text_at = documents.columns.index("text")

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = [measure(t, rules) for t in part.column("text").to_pylist()]
        return replace_text(part, text_at, [row[-1] for row in rows]).filter(pa.array([row[6] for row in rows]))

    return map_slices(documents, documents.schema, "text", task)
