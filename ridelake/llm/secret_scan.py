"""Secret scan: known formats, and strings that zstandard cannot predict from the code around them."""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from ridelake.llm.tables import map_texts

#: Known formats: kind, pattern, the group that is measured, and its least length.
FORMATS = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
]
NOVEL = "novel"

#: Words near which an unpredictable string is likely to be a secret.
SENSITIVE = re.compile(
    r"key|secret|token|passw|passphrase|pwd|auth|bearer|credential|private|signature|cookie|session", re.I | re.A
)
#: A candidate has both letters and digits. It starts at most REACH characters after a sensitive word.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
REACH = 64
BEGIN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]")
#: What may stand between a secret and its continuation on the next line.
NEXT_LINE = re.compile(r"""["']?[\x20\t]*\r?\n[\x20\t]*["']?""")
#: Characters on both sides that prime the compressor, and the compressed bytes a character from which a string is new.
AROUND, NOVELTY = 1024, 0.7

#: Parts of identifiers and placeholders that are common in code and configuration.
IDENTIFIERS = (
    "example placeholder changeme undefined default none null true false test sample dummy your_key_here xxxxxxxx "
    "00000000 12345678 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "api_key access_key secret_key private_key public_key client_id client_secret access_token refresh_token "
    "session_id user_id username password authorization bearer credential certificate signature encryption "
    "getElementById createElement addEventListener prototype constructor function return import from class "
    "string integer boolean float double object array list dict map set config settings environment variable "
    "http https www com org net html json yaml xml utf-8 content-type application database connection host port "
    "localhost server client request response status message error exception timestamp version index value name"
).encode()


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that each character adds for a compressor that knows identifiers and the text around."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate, with other copies of it blanked out.

    A secret is no less a secret where it stands twice. Copies may be assigned
    to other names, so each long part between equals signs is blanked out.
    """
    candidate = text[start:end]
    before, after = text[max(0, start - AROUND - len(candidate)) : start], text[end : end + AROUND + len(candidate)]
    for part in [part for part in candidate.split("=") if len(part) >= 16] or [candidate]:
        before, after = (side.replace(part, " " * len(part)) for side in (before, after))
    return before[-AROUND:] + after[:AROUND]


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, in code points, ordered by start, then by kind as listed."""
    text = text or ""
    found = []
    for order, (kind, pattern, group, least) in enumerate(FORMATS):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    tried, known = -1, sorted((start, end) for start, _, end, _ in found)
    at = 0
    for word in SENSITIVE.finditer(text):
        for begin in BEGIN.finditer(text, max(word.end(), tried), word.end() + REACH + 1):
            start = begin.start()
            while start >= tried:
                match = CANDIDATE.match(text, start)
                tried = end = match.end() if match else start + 1
                if not match:
                    break
                while at < len(known) and known[at][1] <= start:
                    at += 1
                # Part of a known format is reported already.
                if at == len(known) or known[at][0] >= end:
                    if novelty(match[0], surroundings(text, start, end)) < NOVELTY:
                        break
                    found.append((start, len(FORMATS), end, NOVEL))
                if not (following := NEXT_LINE.match(text, end)):
                    break
                start = following.end()
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret in whole texts: one row per document with an array of spans (start, end, kind).

    ``docs`` needs doc_id and text; other columns are ignored. Kinds are
    ``assign`` (a value assigned to a sensitive name), ``access`` (an access
    key id), ``hex`` (a long hexadecimal string) and ``novel``: a string of
    letters and digits near a sensitive word that stays incompressible although
    the compressor is primed with common identifiers and the text around it.
    Such a string may also follow a secret directly on the next line, as in a
    key of many lines.
    Null and empty texts have no spans.
    """

    def work(texts: pd.Series) -> pd.DataFrame:
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(text)] for text in texts]
        return pd.DataFrame({"spans": spans})

    return map_texts(docs, work, "spans array<struct<start: long, end: long, kind: string>>")
