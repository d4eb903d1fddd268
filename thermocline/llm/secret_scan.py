"""Finds credentials in text: by their form, and by how random they look.

Two character Markov models, one of random strings and one of ordinary paths and
identifiers, are trained on labelled samples, so what a text holds decides alone
which secrets are found in it.  A long token is a secret if the
first explains it better than the second, by the logarithm of their ratio.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from importlib.resources import files
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.textbytes import byte_table, runs, slices, text_bytes

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

# Tokens of this form and length are compared by the models.
TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
TOKEN_LENGTH = 20
# A secret's log-likelihood ratio per character, at least.
RANDOM_FROM = 0.3

ALPHABETS = ("0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/")
RANDOM_SAMPLES = 4000
ORDINARY_SAMPLES = 12000

# Words that paths, identifiers and compounds are made of, besides English ones from the license texts.
WORDS = """
    admin api archive article async auth backup batch blog buffer build cache callback category checkout client cloud column comment commit component config
    connection content context controller customer database debug default deploy device docs download email error event export factory feature filter folder
    gallery global handler header hidden html http image import index install instance invoice item javascript json kernel layout library listener login media
    message metadata mobile module network news node order package page parser password payload pixel plugin post product profile project query queue record
    region registry release request response result runtime schema script search season server service session settings shipping socket sport static status
    storage stream style summary system table tag temp template test thread thumbnail title token update upload user util value video view weather website widget
    abschnitt arbeit bildung entwicklung forschung gemeinschaft geschichte gesellschaft gesundheit jahr kinder landschaft regierung schaft sicherheit stadt
    straße verwaltung versicherung wasser wirtschaft zeitung zusammen
    actualité bibliothèque compte développement enseignement environnement gouvernement histoire internationale liberté ministère produits recherche société
    ayuntamiento ciudad conocimiento desarrollo educación empresa información investigación noticias responsabilidad servicios trabajo universidad usuario
""".split()

_LONG = byte_table(TOKEN_CHARACTERS.encode())


def pairs(strings: Iterable[str]) -> np.ndarray:
    """How often each character follows another; the strings' ends count as character 0."""
    counts = np.zeros((128, 128))
    for x in strings:
        codes = np.frombuffer(f"\0{x}\0".encode("ascii", "replace"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def train(random: Iterable[str], ordinary: Iterable[str]) -> np.ndarray:
    """Log-likelihood ratios of character pairs, from samples labelled random and ordinary."""
    one, two = ((x + 1) / (x + 1).sum(1, keepdims=True) for x in (pairs(random), pairs(ordinary)))
    return np.log(one) - np.log(two)


def randomness(token: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio of an ASCII token, per character."""
    codes = np.frombuffer(f"\0{token}\0".encode(), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].mean())


def random_strings(count: int = RANDOM_SAMPLES, seed: int = 0) -> list[str]:
    """Samples labelled random: strings as key generators make them, over the usual alphabets."""
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list(ALPHABETS[i % len(ALPHABETS)]), draw.integers(20, 65))) for i in range(count)]


def ordinary_strings(count: int = ORDINARY_SAMPLES, seed: int = 0) -> list[str]:
    """Samples labelled ordinary: paths, identifiers and compounds as people and programs write them, ruled lines and fillers."""
    draw, texts = Random(seed), (files("thermocline.llm") / "licenses").iterdir()
    english = {word for text in sorted(texts, key=lambda x: x.name) for word in re.findall(r"[a-z]{3,}", text.read_text("utf-8").lower())}
    words, out = [sorted(english), [x for x in WORDS if x.isascii()]], []

    def number() -> str:
        date = f"{draw.randint(1990, 2035)}{draw.randint(1, 12):02}{draw.randint(1, 28):02}"
        return draw.choice((date, date[:4], date[:6], date[4:6], str(draw.randrange(10)), str(draw.randrange(1000)), str(draw.randrange(10**6))))

    while len(out) < count:
        joint, case = draw.choice("//--__==+ "), draw.choice((str.lower, str.lower, str.lower, str.title, str.upper))
        token = ""
        while len(token) < TOKEN_LENGTH:
            part = number() if token and draw.random() < 0.2 else case(draw.choice(draw.choice(words)))
            token += (joint.strip() if draw.random() < 0.8 else draw.choice("/-_=")) * bool(token) + part
        out.append(token if draw.random() < 0.98 else draw.choice("-_=+/xX0") * draw.randint(20, 80))
    return out


def trained() -> np.ndarray:
    """The ratios of both models, trained on their labelled samples; the same wherever and on whatever they are used."""
    return train(random_strings(), ordinary_strings())


def scan(text: str, ratios: np.ndarray, long_tokens: bool = True) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start and then kind.

    ``long_tokens`` says whether the text has a token that the hex form or the
    models could find.  What the models add doesn't overlap a secret found by form.
    """
    found, low = [], text.lower()
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if long_tokens:
        tokens = list(TOKEN.finditer(text))
        for token in tokens:  # a run of 24 hex digits lies in such a token
            found += [("hex", token.start() + m.start(), token.start() + m.end()) for m in HEX.finditer(token[0]) if len(m[0]) >= 24]
        formed = list(found)
        found += [("random", *t.span()) for t in tokens
                  if all(t.end() <= start or end <= t.start() for _, start, end in formed) and randomness(t[0], ratios) >= RANDOM_FROM]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def written(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, ratios: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with counts per form, ``base_spans`` (those found by form) and ``spans`` (all).

    Spans are written as kind:start:end, joined by commas.  A null text is empty.
    Columns of these names are replaced.
    """
    names = ["n_assign", "n_access", "n_hex", "base_spans", "spans"]

    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string")
    def scanned(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows, column = [], pa.array(texts, pa.large_string(), from_pandas=True)
            for at, to in slices(column):
                data, borders = text_bytes(column.slice(at, to - at))
                first, last, tokens = runs(_LONG[data], borders)
                longest = np.concatenate([[0], np.cumsum(last - first >= TOKEN_LENGTH)])
                for text, long in zip(texts.iloc[at:to], (np.diff(longest[tokens]) > 0).tolist(), strict=True):
                    spans = scan(text or "", ratios, long)
                    base = [x for x in spans if x[0] != "random"]
                    rows.append((*(sum(x[0] == kind for x in base) for kind in KINDS[:3]), written(base), written(spans)))
            yield pd.DataFrame(rows, columns=names)

    return docs.withColumn("_found", scanned(text_column)).select(*(c for c in docs.columns if c not in names), "_found.*")
