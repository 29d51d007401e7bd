"""Credentials in texts, single ones and ones that only count together.

Strong patterns are reported wherever they occur: a secret assigned to a
telling name, an access key id, a long hexadecimal key. Weak ones could be
anything by themselves: a user name or mail address, a short password, a bare
random string, the address of a service. They are parts of a credential if complementary
parts stand near: an identifier, a secret and an endpoint whose surroundings
overlap within one paragraph. Parts are linked by an interval join over each
text's sorted parts, which takes time in proportion to their number.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint")

_VALUE = r"[A-Za-z0-9+/_.=-]+"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(%s)""" % _VALUE, re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMED = re.compile(r"""(?<![A-Za-z0-9])(?:(user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id)|(pwd|pass|pin|auth|key|credentials?|client_?secret))["']?\x20*[:=]\x20*["']?(%s)""" % _VALUE, re.I | re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/=_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_.-])")
_ENDPOINT = re.compile(r"""(?:[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?|(?<![A-Za-z0-9])(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+)""", re.A)
_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.A)
# What a text must hold for a pattern to be worth trying.
_ASSIGNS = r"""[:=] *["']?[A-Za-z0-9+/_.=-]"""
_RANDOMS = r"[A-Za-z0-9+/]{32}"

SPAN = "struct<kind:string,start:int,end:int>"


def _strong(text: str, assigns: bool) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, role) of the patterns that count alone."""
    found = []
    if assigns:
        found += [(m.start(), m.end(), "assign", "secret") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", "identifier") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", "secret") for m in _HEX.finditer(text)]
    return found


def _weak(text: str, strong: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Candidates outside all strong spans; where two overlap, the first one stands.

    None if there is no secret, which every credential needs.
    """
    found = []
    for m in _NAMED.finditer(text):
        kind = "identifier" if m[1] else "secret"
        found.append((m.start(), m.end(), kind, kind))
    found += [(m.start(), m.end(), "secret", "secret") for m in _RANDOM.finditer(text)]
    if not any(p[3] == "secret" for p in strong + found):
        return []
    found += [(m.start(), m.end(), "endpoint", "endpoint") for m in _ENDPOINT.finditer(text)]
    if "@" in text:
        found += [(m.start(), m.end(), "identifier", "identifier") for m in _MAIL.finditer(text)]
    taken = sorted((a, b) for a, b, *_ in strong)
    starts, reach = [a for a, _ in taken], np.maximum.accumulate([b for _, b in taken] or [0])
    out, last = [], -1
    for part in sorted(found):
        i = int(np.searchsorted(starts, part[1]))
        if part[0] >= last and not (i and reach[i - 1] > part[0]):
            out.append(part)
            last = part[1]
    return out


def _linked(parts: list[tuple[int, int, str, str]], text: str, reach: int) -> list[bool]:
    """Whether a part of a complementary role lies within ``reach`` characters in its paragraph."""
    breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]
    start, end = (np.array([p[i] for p in parts]) for i in (0, 1))
    scope = np.searchsorted(breaks, start)
    role = np.array([WEAK_KINDS.index(p[3]) for p in parts])
    linked = np.zeros((len(parts), len(WEAK_KINDS)), bool)
    for k in range(len(WEAK_KINDS)):
        mine = np.flatnonzero(role == k)
        if not len(mine):
            continue
        # The nearest part of this role before and after each part, by position.
        after = np.searchsorted(start[mine], start)
        for at in (after - 1, after, after + 1):
            there = (at >= 0) & (at < len(mine))
            other = mine[np.clip(at, 0, len(mine) - 1)]
            gap = np.maximum(start[other] - end, start - end[other])
            linked[:, k] |= there & (role != k) & (scope[other] == scope) & (gap <= reach)
    # A secret needs an identifier or endpoint; those two need a secret.
    secret = WEAK_KINDS.index("secret")
    return np.where(role == secret, linked.any(axis=1), linked[:, secret]).tolist()


def find_credentials(text: Column, reach: int = 200) -> Column:
    """Spans of all credentials in a text, in order of their start.

    An array of (kind, start, end) in characters, end exclusive: ``assign``,
    ``access`` and ``hex`` are certain by themselves, ``identifier``,
    ``secret`` and ``endpoint`` are weak and reported only with complementary
    parts within ``reach`` characters of the same paragraph. Weak spans never
    overlap certain ones. Null and empty texts give an empty array.
    """
    kinds = {k: i for i, k in enumerate(STRONG_KINDS + WEAK_KINDS)}

    @F.arrow_udf(f"array<{SPAN}>")
    def of_batch(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        assigns = pc.match_substring_regex(texts, _ASSIGNS).to_pylist()
        randoms = pc.match_substring_regex(texts, _RANDOMS).to_pylist()
        out = []
        for text, assign, random in zip(texts.to_pylist(), assigns, randoms):
            found = _strong(text, assign)
            if (found or assign or random) and (more := _weak(text, found)):
                parts = sorted(found + more)
                keep = _linked(parts, text, reach)
                found = [p for p, near in zip(parts, keep) if near or p[2] in STRONG_KINDS]
            found.sort(key=lambda p: (p[0], kinds[p[2]]))
            out.append([{"kind": kind, "start": a, "end": b} for a, b, kind, _ in found])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return of_batch(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the name of the first. A
    text without spans is unchanged; null stays null.
    """
    @F.arrow_udf("string")
    def of_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts.to_pylist(), found.to_pylist()):
            if text and parts:
                pieces, at = [], 0
                for part in parts:
                    if part["start"] >= at:
                        pieces += [text[at:part["start"]], f"<{part['kind']}>"]
                    at = max(at, part["end"])
                text = "".join([*pieces, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    return F.when(F.size(spans) > 0, of_batch(text, spans)).otherwise(text)
