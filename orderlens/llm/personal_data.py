"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Patterns find mentions in full form. A skip-chain conditional random field then labels the
other tokens with digits or an ``@``: neighbours in a text share a potential, and so do distant
mentions with the same digits or name, so that a number found once in full is also found where
it stands in short. Messages pass along both kinds of links until each document's labels agree.

Disguised forms (``jane at example dot org``) take part too. Clear ones count as personal data
unless the field speaks against it; the others only where the field ties them to something known.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import batch_of, map_rows, texts
from orderlens.llm.disguises import Disguise, disguises, luhn

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
CLEAR = 0.9  # how likely a clear disguise is what it reads as, before the field is asked
AT_REST = 1e-4  # the largest change of a message that counts as none
SPAN_TYPE = "array<struct<kind: string, start: bigint, stop: bigint, pattern: boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("pattern", pa.bool_())]))

_ANY = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits whose own match failed.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S*[0-9@]\S*")
_NOT_DIGIT = re.compile(r"[^0-9]")
_EDGES = ".,;:!?()[]{}<>\"'|*#$%&"


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = start < at and _DOMAIN.match(text, at)
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each mention in full form, by kind and start."""
    if not _ANY.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _name(text: str) -> str:
    """What a mention shares with other forms of it: its last seven digits, or its name."""
    digits = _NOT_DIGIT.sub("", text)
    return digits[-7:] if len(digits) >= 7 and "@" not in text else text.split("@")[0].lower()


def _shape(text: str) -> int:
    """A token's form as a small number: count of digits, check digit, and other signs it has."""
    digits = _NOT_DIGIT.sub("", text)
    signs = ("@" in text) * 8 + ("." in text) * 4 + ("-" in text) * 2 + any(c.isalpha() for c in text)
    return (min(len(digits), 20) * 2 + (13 <= len(digits) <= 19 and luhn(digits))) * 16 + signs


SHAPES = 21 * 32


def mentions(text: str) -> list[tuple[int, int, int]]:
    """Mentions in full form and all other tokens with digits or an ``@``, in order of place."""
    full = sorted((a, b, k) for k, a, b in pattern_spans(text))
    out, n, covered = list(full), 0, -1
    for m in _TOKEN.finditer(text) if _ANY.search(text) else ():
        start = m.end() - len(m[0].lstrip(_EDGES))
        stop = start + len(m[0].strip(_EDGES))
        while n < len(full) and full[n][0] < stop:
            covered = max(covered, full[n][1])
            n += 1
        if start < stop and covered <= start:
            out.append((start, stop, OTHER))
    return sorted(out)


def with_disguises(found: list[tuple[int, int, int]], text: str) -> tuple[list[tuple[int, int, int]], dict[int, Disguise]]:
    """``found`` with the disguised forms of ``text``, and those forms by their place in the list.

    Forms that overlap a mention in full form are left out; other tokens give way to them.
    """
    full, forms, n = [m for m in found if m[2] != OTHER], [], 0
    for d in disguises(text):
        while n < len(full) and full[n][1] <= d.start:
            n += 1
        if n == len(full) or full[n][0] >= d.stop:
            forms.append(d)
    if not forms:
        return found, {}
    kept, n = [(d.start, d.stop, OTHER, d) for d in forms], 0
    for a, b, k in found:
        while n < len(forms) and forms[n].stop <= a:
            n += 1
        if k != OTHER or n == len(forms) or forms[n].start >= b:
            kept.append((a, b, k, None))
    kept.sort(key=lambda m: m[:3])
    return [m[:3] for m in kept], {i: m[3] for i, m in enumerate(kept) if m[3]}


class LabelField:
    """The field's potentials, as logarithms."""

    def __init__(self, shapes: np.ndarray, pairs: np.ndarray, same: np.ndarray):
        """Takes counts of labels by shape, of neighbouring labels, and of agreeing and other links."""
        # What no pattern matched is of unknown kind, however much of it there is: its shape and its
        # neighbours tip the scale between kinds, but only a link to a full mention outweighs OTHER.
        known = shapes[:, :OTHER]
        of_shape = np.full((len(shapes), OTHER + 1), 2.0)
        of_shape[:, :OTHER] = 0.05 * (1 + known / np.maximum(known.sum(1, keepdims=True), 1))
        self.unary = np.log(of_shape / of_shape.sum(1, keepdims=True))
        joint = (pairs[:OTHER, :OTHER] + 1.0) / (pairs[:OTHER, :OTHER] + 1.0).sum()
        self.near = np.ones((OTHER + 1, OTHER + 1))
        self.near[:OTHER, :OTHER] = np.clip(joint / np.outer(joint.sum(1), joint.sum(0)), 2 / 3, 3 / 2)
        agree = (same[0] + 99.0) / (same.sum() + 100.0)
        self.far = np.full((OTHER + 1, OTHER + 1), (1 - agree) / OTHER)
        np.fill_diagonal(self.far, agree)

    def label(self, text: str) -> list[tuple[int, int, int, bool]]:
        """Kind, start, end and whether a pattern found it, of each mention in ``text``."""
        found, forms = with_disguises(mentions(text), text)
        if all(k == OTHER for _, _, k in found) and not any(d.clear for d in forms.values()):
            return []  # nothing to agree with
        plain = [forms[i].plain if i in forms else text[a:b] for i, (a, b, _) in enumerate(found)]
        own = np.array([np.exp(self.unary[_shape(plain[i])]) if k == OTHER else np.eye(OTHER + 1)[k] for i, (_, _, k) in enumerate(found)])
        for i, d in forms.items():
            if d.clear:
                own[i] = (1 - CLEAR) / OTHER
                own[i, KINDS.index(d.kind)] = CLEAR
        sure = np.array([k != OTHER for _, _, k in found])
        # Links: each mention to the one before it, and to the last one and the first full one of
        # the same name.
        links, last, full = [(i - 1, i, self.near) for i in range(1, len(found))], {}, {}
        names = [_name(p) for p in plain]
        for i, (_, _, k) in enumerate(found):
            if k != OTHER or (i in forms and forms[i].clear):
                full.setdefault(names[i], i)
        for i, name in enumerate(names):
            links += [(j, i, self.far) for j in {last.get(name, i), full.get(name, i)} - {i}]
            last[name] = i
        if sure.all():
            links = []
        one, two = (np.array([link[s] for link in links], int) for s in (0, 1))
        tables = np.array([link[2] for link in links]).reshape(-1, OTHER + 1, OTHER + 1)
        forth, back = np.ones((2, len(links), OTHER + 1)) / (OTHER + 1)
        belief, labels, step, moving = own, None, 0.5, bool(links)
        while moving:
            logs = np.log(own + 1e-30)
            np.add.at(logs, two, np.log(forth))
            np.add.at(logs, one, np.log(back))
            belief = np.exp(logs - logs.max(1, keepdims=True))
            belief /= belief.sum(1, keepdims=True)
            belief[sure] = own[sure]  # however many links speak against it
            new_forth = np.einsum("li,lij->lj", belief[one] / back, tables)
            new_back = np.einsum("lj,lij->li", belief[two] / forth, tables)
            # Part of each old message stays, and ever more of it, so that cycles can't swing forever.
            forth_change = step * (new_forth / new_forth.sum(1, keepdims=True) - forth)
            back_change = step * (new_back / new_back.sum(1, keepdims=True) - back)
            forth, back = np.maximum(forth + forth_change, 1e-12), np.maximum(back + back_change, 1e-12)
            before, labels = labels, belief.argmax(1).tolist()
            moving = labels != before or max(np.abs(forth_change).max(), np.abs(back_change).max()) > AT_REST
            step *= 0.99
        labels = belief.argmax(1).tolist()
        spans = [(k if k != OTHER else labels[i], a, b, k != OTHER) for i, (a, b, k) in enumerate(found)]
        return sorted(s for s in spans if s[0] != OTHER)


def learn(docs: DataFrame) -> LabelField:
    """Potentials from counts over all documents; mentions in full form are the known labels.

    Links count where both ends are in full form. An empty table gives the field's priors.
    """

    def count(batches):
        shapes, pairs, same = np.zeros((SHAPES, OTHER + 1), "i8"), np.zeros((OTHER + 1, OTHER + 1), "i8"), np.zeros(2, "i8")
        for batch in batches:
            for text in batch.column("text").to_pylist():
                before, last = None, {}
                for a, b, k in mentions(text or ""):
                    if k != OTHER:
                        shapes[_shape(text[a:b]), k] += 1
                        if before not in (None, OTHER):
                            pairs[before, k] += 1
                        name = _name(text[a:b])
                        if name in last:
                            same[int(last[name] != k)] += 1
                        last[name] = k
                    before = k
        counts = np.concatenate([shapes.ravel(), pairs.ravel(), same])
        at = np.flatnonzero(counts)
        yield batch_of(at=pa.array(at), n=pa.array(counts[at]))

    totals = np.zeros(SHAPES * (OTHER + 1) + (OTHER + 1) ** 2 + 2)
    for at, n in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    shapes, pairs, same = np.split(totals, [SHAPES * (OTHER + 1), len(totals) - 2])
    return LabelField(shapes.reshape(SHAPES, -1), pairs.reshape(OTHER + 1, -1), same)


def find_personal_data(docs: DataFrame, field: LabelField | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``spans``: kind, start, stop and pattern.

    Places count code points, ``stop`` is exclusive and ``pattern`` tells mentions in full form
    from those the field adds. Spans are ordered by kind, then place. Null and empty texts have
    none. A column that is already called ``spans`` is replaced.
    """
    field = field or learn(docs)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[{"kind": KINDS[k], "start": a, "stop": b, "pattern": p} for k, a, b, p in shared.value.label(t)] for t in texts(batch.column("text"))]
        return batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(rows, _ARROW_SPANS))

    out = docs.withColumn("spans", F.lit(None).cast(SPAN_TYPE))
    return map_rows(out, work, out.schema)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, called after the first. Texts without any stay as they are; a
    column ``n_chars``, if there is one, follows the text, and one called ``spans`` is dropped.
    """
    found = find_personal_data(docs)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        new = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts, at = [], 0
            for s in sorted(spans, key=lambda s: (s["start"], s["stop"])):
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["stop"])
            new.append("".join([*parts, text[at:]]) if spans else text)
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, pa.string()))

    out = map_rows(found, work, found.schema).drop("spans")
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
