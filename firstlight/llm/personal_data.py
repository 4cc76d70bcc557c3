"""Personal data in texts: fixed patterns, and a linear-chain CRF over word shapes for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from ipaddress import ip_address
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import Texts, Words, lookup, running_count, slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, index in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Works from each @ outwards, so long runs of letters are read once.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str, strict: bool = True) -> list[Span]:
    """Spans of each kind; ``strict`` asks for the right check digit of card numbers."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and (not strict or luhn(digits)):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


# Word shapes: which characters a word has, as one code in a mixed radix.
_SHAPE = {"digits": 12, "letters": 2, "at": 2, "dots": 4, "plus": 2, "brackets": 2, "dashes": 2, "colons": 4, "zero": 2}
#: Numbers of digits that count as one: dates have 8, phone numbers 9 to 11, most card numbers 15 or 16.
_DIGITS = np.array([0, 1, 2, 3, 4, 5, 5, 5, 6, 7, 7, 7, 8, 8, 8, 9, 9, 10, 10, 10, 11])
_BYTES = np.arange(256)
_CLASSES = {
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "letters": ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128),
    **{k: np.isin(_BYTES, np.frombuffer(v, np.uint8)) for k, v in {"at": b"@", "dots": b".", "plus": b"+", "brackets": b"()", "dashes": b"-", "colons": b":"}.items()},
}
N_CODES = int(np.prod(list(_SHAPE.values())))
#: Marks that end a word but not the data in it.
_TRAILING = frozenset(b".,;:!?\"'|<>")

LABELS = 1 + 2 * len(KINDS)  # outside, then the first and further words of each kind


def _code_features() -> np.ndarray:
    """One row for each code with a one-hot column for every value of every part."""
    parts, rest = [], np.arange(N_CODES)
    for size in reversed(_SHAPE.values()):
        parts.insert(0, np.eye(size)[rest % size])
        rest = rest // size
    return np.hstack([*parts, np.ones((N_CODES, 1))])


_FEATURES = _code_features()


def shape_codes(texts: Texts, words: Words) -> np.ndarray:
    """The shape code of each word; a dot or colon at its end doesn't count."""
    code = np.zeros(len(words.starts), np.int64)
    for name, size in _SHAPE.items():
        if name == "zero":
            n = (texts.data[words.starts] == ord("0")).astype(np.int64)
        else:
            run = running_count(lookup(_CLASSES[name], texts.data))
            n = run[words.ends - (name in ("dots", "colons"))] - run[words.starts]
        code = code * size + (_DIGITS[np.minimum(n, len(_DIGITS) - 1)] if name == "digits" else np.minimum(n, size - 1))
    return code


def _part(codes: np.ndarray, name: str) -> np.ndarray:
    """One part of each shape code."""
    names = list(_SHAPE)
    return codes // int(np.prod([_SHAPE[k] for k in names[names.index(name) + 1 :]])) % _SHAPE[name]


def _allowed() -> np.ndarray:
    """Penalties that let a further word follow only a word of its own kind."""
    a = np.zeros((LABELS, LABELS))
    for k in range(len(KINDS)):
        a[:, 2 + 2 * k] = -1e3
        a[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = 0
    return a


_ALLOWED = _allowed()
_FIRST = _ALLOWED[0]


@dataclass
class ShapeCrf:
    """Weights for a word's own shape, its neighbours' shapes and label pairs."""

    weights: np.ndarray  # offset -1, 0 and 1; feature; label
    pairs: np.ndarray

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores of words in rows of codes; -1 is no word."""
        table = np.concatenate((_FEATURES @ self.weights, np.zeros((3, 1, LABELS))), axis=1)
        edge = np.full((len(codes), 1), -1)
        return table[1][codes] + table[0][np.hstack((edge, codes[:, :-1]))] + table[2][np.hstack((codes[:, 1:], edge))]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best labels of each row by Viterbi's algorithm, all rows at once; padding changes none."""
        score, move, real = self.scores(codes), self.pairs + _ALLOWED, codes >= 0
        best, back = score[:, 0] + _FIRST, np.zeros((codes.shape[1], len(codes), LABELS), np.int8)
        for t in range(1, codes.shape[1]):
            step = best[:, :, None] + move
            back[t] = np.where(real[:, t, None], step.argmax(axis=1), np.arange(LABELS))
            best = np.where(real[:, t, None], step.max(axis=1) + score[:, t], best)
        out = np.zeros(codes.shape, np.int64)
        out[:, -1] = best.argmax(axis=1)
        for t in range(codes.shape[1] - 1, 0, -1):
            out[:, t - 1] = back[t, np.arange(len(codes)), out[:, t]]
        return out


def train(codes: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2) -> ShapeCrf:
    """Fit the CRF by gradient ascent (Adam) on the likelihood of labelled rows.

    ``codes`` and ``labels`` have a row for each stretch of words, padded with
    -1 and 0 at the end.
    """
    real = codes >= 0
    crf = ShapeCrf(np.zeros((3, _FEATURES.shape[1], LABELS)), np.zeros((LABELS, LABELS)))
    if not len(codes):
        return crf
    features = np.concatenate((_FEATURES, np.zeros((1, _FEATURES.shape[1]))))
    edge = np.full((len(codes), 1), -1)
    near = [features[np.hstack((edge, codes[:, :-1]))], features[codes], features[np.hstack((codes[:, 1:], edge))]]
    gold = np.eye(LABELS)[labels] * real[:, :, None]
    gold_pairs = np.einsum("btl,btm->lm", gold[:, :-1], gold[:, 1:])
    params = [crf.weights, crf.pairs]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        score = crf.scores(codes)
        emit = np.exp(score - score.max(axis=2, keepdims=True))
        move = np.exp(crf.pairs + _ALLOWED)
        steps = codes.shape[1]
        ahead, behind = np.zeros_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] * np.exp(_FIRST)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            a = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        expected = np.zeros_like(move)
        for t in range(steps - 2, -1, -1):
            b = (emit[:, t + 1] * behind[:, t + 1]) @ move.T
            b = np.where(real[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
            behind[:, t] = b
            pair = ahead[:, t, :, None] * move * (emit[:, t + 1] * behind[:, t + 1])[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True) * real[:, t + 1, None, None]).sum(axis=0)
        chance = ahead * behind
        chance = chance / chance.sum(axis=2, keepdims=True) * real[:, :, None]
        slopes = [np.stack([np.einsum("btf,btl->fl", x, gold - chance) for x in near]), gold_pairs - expected]
        for p, g, m, v in zip(params, slopes, first, second, strict=True):
            g = g / len(codes) - 1e-4 * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return crf


#: Words decoded at once, padding included; one longer stretch is decoded alone.
BATCH_WORDS = 1 << 17


def stretches(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last words (end exclusive) of the places that can hold personal data.

    All kinds have a digit or an @; a stretch holds such words with up to two
    others between and around them.
    """
    near = np.zeros(len(codes), bool)
    hot = np.flatnonzero((_part(codes, "digits") > 0) | (_part(codes, "at") > 0))
    for d in (-2, -1, 0, 1, 2):
        i = hot + d
        ok = (i >= 0) & (i < len(codes))
        near[i[ok][owner[i[ok]] == owner[hot[ok]]]] = True
    change = np.flatnonzero(np.diff(np.concatenate(([False], near, [False])).astype(np.int8)))
    edges = np.concatenate((change, np.flatnonzero(near[1:] & near[:-1] & (owner[1:] != owner[:-1])).repeat(2) + 1))
    edges.sort(kind="stable")
    return edges[::2], edges[1::2]


def batches_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the stretches to decode together, shorter ones first, so that little is padding."""
    order = np.argsort(lengths, kind="stable")
    i = 0
    while i < len(order):
        width = lengths[order[i : i + BATCH_WORDS]]
        n = max(1, int(np.searchsorted(width * np.arange(1, len(width) + 1), BATCH_WORDS, "right")))
        yield order[i : i + n]
        i += n


def padded(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Stretches as rows of codes, -1 after their ends."""
    at = starts[:, None] + np.arange(int((ends - starts).max(initial=1)))
    return np.where(at < ends[:, None], np.append(codes, -1)[np.minimum(at, len(codes))], -1)


def model_spans(texts: Texts, crf: ShapeCrf) -> list[list[Span]]:
    """Spans that the model finds in each text, in code points."""
    words = texts.words()
    found: list[list[Span]] = [[] for _ in range(len(texts))]
    codes, owner = shape_codes(texts, words), words.text_of()
    starts, ends = stretches(codes, owner)
    points = running_count((texts.data & 0xC0) != 0x80)
    for part in batches_by_length(ends - starts):
        labels = crf.decode(padded(codes, starts[part], ends[part]))
        for row, t in np.argwhere(labels % 2 == 1):
            first = last = starts[part[row]] + t
            if first >= ends[part[row]]:
                continue
            while t + 1 < labels.shape[1] and last + 1 < ends[part[row]] and labels[row, t + 1] == labels[row, t] + labels[row, t] % 2:
                last, t = last + 1, t + 1
            a, b = words.starts[first], words.ends[last]
            while b > a and texts.data[b - 1] in _TRAILING:
                b -= 1
            while b > a and texts.data[a] in _TRAILING:
                a += 1
            doc = owner[first]
            if a < b:
                base = points[texts.bounds[doc]]
                kind = (labels[row, t] - 1) // 2
                found[doc].append((int(points[a] - base), int(kind), int(points[b] - base)))
    return found


_CARD_GROUPS = re.compile(r"[0-9]{12,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}")
_ADDRESS = re.compile(r"\S+ ?@ ?[^\s@]+\.[^\s@.]+")
_PHONE_GROUPS = re.compile(r"(?:\+|00)?[0-9 ()-]+|[0-9]{3}\.[0-9]{3}\.[0-9]{4}")


def possible(kind: int, text: str) -> bool:
    """Whether a word or words that the model marked can be data of that kind.

    The model sees shapes only. Numbers in a row look like a card number, and
    times or names in code look like an address.
    """
    digits = sum(c.isdigit() for c in text)
    if KINDS[kind] == "email":
        return _ADDRESS.fullmatch(text) is not None
    if KINDS[kind] == "ip":
        try:
            return bool(ip_address(text)) and digits > 1
        except ValueError:
            return False
    if KINDS[kind] == "card":
        groups = re.split("[ .-]", text)
        return _CARD_GROUPS.fullmatch(text) is not None and not (len(groups) > 1 and all("1000" <= g < "3000" for g in groups))
    return 9 <= digits <= 15 and _PHONE_GROUPS.fullmatch(text) is not None


def apart_from(base: list[Span], extra: list[Span]) -> list[Span]:
    """Those of ``extra`` that overlap none of ``base``, which is sorted."""
    starts, ends = [b[0] for b in base], list(accumulate((b[2] for b in base), max))
    return [s for s in extra if not (n := bisect_left(starts, s[2])) or ends[n - 1] <= s[0]]


def all_spans(texts: Texts, crf: ShapeCrf) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text with the spans of its patterns and all spans; the model adds none that overlap those."""
    raw = texts.data.tobytes()
    for i, extra in enumerate(model_spans(texts, crf)):
        text = raw[texts.bounds[i] : texts.bounds[i + 1]].decode()
        base = pattern_spans(text)
        more = [s for s in extra if possible(s[1], text[s[0] : s[2]])]
        yield text, base, sorted(base + apart_from(base, more))


# Forms of each kind, with those that the patterns miss, and of other words with digits or an @;
# "#" stands for a digit, "w" for a word, "x" for a hexadecimal digit.
_FORMS = {
    "email": ("w@w.w", "w.w@w.w", "w.##@w#.w.w", "w-w@w.w.w", "w@wé.w", "w @ w.w", "w.w @ w.w"),
    "ip": ("##.#.#.#", "###.##.###.##", "###.###.#.##", "#xxx:xxx::#", "#xxx:xxx:#:x::xx#", "xxxx::xxxx:xxx#:xxxx:xx##"),
    "card": ("#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####", "####-######-#####"),
    "phone": (
        *("+# (###) ###-####", "+## ## #######", "+###########", "+##-###-#######", "(###) ###-####", "(0##) #######", "(###)###-####"),
        *("###-###-####", "###.###.####", "#-###-###-####", "0## #######", "0### ######", "0##-#######", "00## ## #######", "00## ### ######", "0## ### ####"),
    ),
    "": (
        *("#", "##", "###", "####", "#####", "######", "########", "##########", "#############", "#" * 24, "#.#", "#.#.#", "##.##", "#,###", "#,###,###"),
        *("$##.##", "##%", "##:##", "##:##:##", "####-##-##", "####-##-##w##:##:##", "##.##.####", "##/##/####", "####-####", "##-##", "(####)", "(#)", "+#", "-#.#"),
        *("w#", "w-##", "#w", "w=xxxxxxx#xxxxxx##", "w#w##w#w", "x#xx##xx" * 4, "x#xx##xx" * 5, "@w", "@w##", "w @ w", "# w ## w", "w://w.w/w/##", "0.##", "0"),
        *("# # #", "## ## ##", "### ### ###", "# ### ## #### #", "#### #### ####", "##.# #.# ##.#", "##### ##### #####", "w ####, ####"),
    ),
}


def example_lines(copies: int = 16) -> tuple[list[str], list[list[Span]]]:
    """A table of generated lines with their spans: ``copies`` of every form, always the same ones."""
    draw = Random(1)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    fill = {"#": lambda: draw.choice("0123456789"), "w": lambda: letters(draw.randint(2, 9)), "x": lambda: draw.choice("0123456789abcdef")}
    around = lambda: [letters(draw.randint(1, 9)) + draw.choice(["", "", "", ",", "."]) for _ in range(draw.randint(0, 3))]
    lines, spans = [], []
    for kind, forms in _FORMS.items():
        for form in forms * copies:
            data = "".join(fill[c]() if c in fill else c for c in form)
            before, after = around(), around()
            if draw.random() < 0.2:  # in a list or table of numbers
                before.append(str(draw.randint(1, 99)))
                after.insert(0, str(draw.randint(1, 99)))
            start = len(" ".join([*before, ""]))
            lines.append(" ".join([*before, data + draw.choice(["", "", ",", "."]), *after]))
            spans.append([(start, KINDS.index(kind), start + len(data))] if kind else [])
    return lines, spans


@lru_cache(maxsize=1)
def default_model() -> ShapeCrf:
    """The model trained on the table of examples, whatever the documents hold."""
    return train_on_lines(*example_lines())


def train_on_lines(lines: list[str], spans: list[list[Span]] | None = None) -> ShapeCrf:
    """Train on lines with the spans given, or else with those of the patterns, whatever their check digits."""
    rows, labels = [], []
    for line, known in zip(lines, spans or [pattern_spans(x, strict=False) for x in lines], strict=True):
        raw = np.frombuffer(line.encode(), np.uint8)
        texts = Texts(raw, np.array([0, len(raw)]))
        words = texts.words()
        codes = shape_codes(texts, words)
        points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        label = np.zeros(len(codes), np.int64)
        for start, kind, end in known:
            inside = np.flatnonzero((points[words.ends] > start) & (points[words.starts] < end))
            if len(inside) and not label[inside].any():
                label[inside] = 2 + 2 * kind
                label[inside[0]] = 1 + 2 * kind
        for a, b in zip(*stretches(codes, np.zeros(len(codes), int)), strict=True):
            rows.append(codes[a:b])
            labels.append(label[a:b])
    width = max(map(len, rows), default=1)
    pad = lambda xs, fill: np.array([np.pad(x, (0, width - len(x)), constant_values=fill) for x in xs])
    return train(pad(rows, -1), pad(labels, 0))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(documents: DataFrame, crf: ShapeCrf | None = None) -> DataFrame:
    """Counts and places of personal data in every row.

    ``n_email`` to ``n_phone`` and ``base_sha256`` cover what the patterns
    find; ``spans`` also has what the model adds; ``crf`` replaces the default
    one. Null texts count as empty.
    """
    crf = crf or default_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in slices(b.column("text")):
                found = [(base, spans) for _, base, spans in all_spans(texts, crf)]
                counts = [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
                digests = [sha256(_listed(base).encode()).hexdigest() for base, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(at, len(texts)), *counts, pa.array(digests), pa.array([_listed(s) for _, s in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
                )

    kinds = ", ".join(f"n_{k} bigint" for k in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {dict(documents.dtypes)['doc_id']}, {kinds}, base_sha256 string, spans string"
    )


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one."""
    out, end = [], 0
    for a, k, b in spans:
        if a >= end:
            out += [text[end:a], f"[{KINDS[k].upper()}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_personal_data(documents: DataFrame, crf: ShapeCrf | None = None) -> DataFrame:
    """``documents`` with personal data masked in ``text`` and ``n_chars`` counted anew; null texts stay null."""
    crf = crf or default_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.schema.get_field_index("text")
            for at, texts in slices(b.column("text")):
                part = b.slice(at, len(texts))
                clean = pa.array([masked(t, s) for t, _, s in all_spans(texts, crf)], b.schema.field(column).type, mask=np.array(part.column("text").is_null()))
                yield part.set_column(column, b.schema.field(column), clean)

    out = documents.mapInArrow(rows, documents.schema)
    if "n_chars" in documents.columns:
        counted = F.when(F.col("n_chars").isNotNull(), F.length(F.coalesce("text", F.lit(""))))
        out = out.withColumn("n_chars", counted.cast(dict(documents.dtypes)["n_chars"]))
    return out
