"""Personal data and secrets in documents: fixed patterns, and a learned model for other forms."""

from __future__ import annotations

import hashlib
import random
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.span_model import LONGEST, TOKENS, SpanModel, luhn
from pacewatch.session import ship_package

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ["email", "ip", "card", "phone"]
#: The model looks at words with one of these, and at the words between and before them.
SIGNAL = re.compile("[0-9@]")
SPACE = re.compile(r"\s")


def emails(text: str):
    """Mail addresses from left to right, in time linear in the text."""
    end = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield "email", start, end


def octet(part: str) -> bool:
    """Whether a digit string is a number of at most 255."""
    return len(part := part.lstrip("0")) < 4 and int(part or 0) < 256


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns; a match that fails its check is dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(octet, m.group().split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def stretches(text: str):
    """Start and text of the parts that the model reads: signal words and two words before.

    Long parts are cut.  The next one then starts, at the third value, a longest span before the cut:
    spans that start earlier are whole in this part, and later ones belong to the next.
    """
    at = 0
    while signal := SIGNAL.search(text, at):
        start = signal.start()
        for _ in range(3):
            start = max(text.rfind(" ", at, max(start - 1, at)), text.rfind("\n", at, max(start - 1, at)), at - 1) + 1
        end, far = signal.end(), signal.end()
        while True:
            stop = SPACE.search(text, far)
            end = stop.start() if stop else len(text)
            following = SIGNAL.search(text, end, end + 12)
            if not following:
                at = max(end, signal.end())
                break
            if end - start > 400 and len(tokens := [m.start() for m in TOKENS.finditer(text, start, end)]) > 2 * LONGEST:
                at = tokens[-LONGEST]
                at = max((m.end() for m in SPACE.finditer(text, start + 1, at)), default=at)
                break
            far = following.end()
        yield start, text[start:end], at


def examples(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Invented texts with marked spans in forms that the patterns miss, among harmless numbers."""
    r = random.Random(seed)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda: "".join(r.choice("abcdefghilmnoprstuvwyzéäñ") for _ in range(r.randint(2, 9)))

    def card():
        body = digits(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return r.choice([".", "/", "_", " ", ""]).join(body[k : k + 4] for k in range(0, 16, 4))

    def number_off():
        while luhn(number := digits(r.choice([12, 14, 16, 16, 16, 18]))):
            pass
        return number

    made = {
        "phone": lambda: r.choice([
            f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
            f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"0{digits(2)}/{digits(7)}",
        ]),
        "email": lambda: r.choice([f"{word()}.{digits(2)}@{word()}{digits(1)}.{word()}.com", f"{word()}@{word()}.{r.choice(['de', 'org', 'fr'])}"]),
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "secret": lambda: "".join(r.choice(r.choice(["0123456789abcdef", "0123456789ABCDEF"])) for _ in range(r.randint(24, 40))),
    }
    harmless = [
        lambda: f"{r.randint(1, 9)}.{r.randint(0, 9)}", lambda: f"{r.randint(1900, 2030)}", lambda: digits(r.randint(1, 9)), number_off,
        lambda: f"{r.randint(1990, 2030)}-{r.randint(10, 12)}-{r.randint(10, 28)}", lambda: f"{r.randint(10, 23)}:{r.randint(10, 59)}",
        lambda: f"{r.randint(1, 999)},{digits(3)}.{digits(2)}", number_off, lambda: f"{r.randint(1, 9)}.{r.randint(1, 9)}.{r.randint(1, 9)}",
        lambda: f"{word()}{digits(r.randint(1, 4))}", lambda: f"{digits(3)} {digits(3)}", lambda: f"@{word()}",
        lambda: " | ".join(digits(r.randint(1, 4)) for _ in range(3)),
    ]
    built = []
    for _ in range(count):
        text, spans = f"{word()} {word()} ", []
        for _ in range(r.randint(1, 2)):
            if r.random() < 0.5:
                kind = r.choice(list(made))
                if kind == "secret":
                    text += r.choice(["token = ", "api_key: ", "secret=", "password ", ""]) + r.choice(['"', "'", ""])
                value = made[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + r.choice(["", "", '"', ".", ",", "!!", "###", ")"])
            else:
                text += r.choice(harmless)() + r.choice(["", "", ".", ",", "%", "!!", "$$$"])
            text += " " + word() * (r.random() < 0.5)
        built.append((text.rstrip(), spans))
    return built


def trained_model(count: int = 900, seed: int = 0) -> SpanModel:
    """The span model, fitted on ``count`` invented examples."""
    return SpanModel([*KINDS, "secret"]).fit(examples(count, seed))


def find_personal_data(text: str, model: SpanModel) -> tuple[list, list]:
    """Spans of the patterns, and all spans: those and the model's that touch none of them."""
    base, added = [], []
    if SIGNAL.search(text):
        rank = {kind: k for k, kind in enumerate([*KINDS, "secret"])}
        base = sorted(pattern_spans(text), key=lambda s: (s[1], rank[s[0]]))
        known, k, reached, done = [(a, b) for _, a, b in base], 0, 0, 0
        for start, part, following in stretches(text):
            read = max(done - start, 0)
            for kind, a, b in model.find(part[read:]):
                a, b = a + start + read, b + start + read
                if a >= following:
                    break
                done = b
                while k < len(known) and known[k][0] < b:
                    reached = max(reached, known[k][1])
                    k += 1
                if reached <= a:
                    added.append((kind, a, b))
        added = sorted(base + added, key=lambda s: (s[1], rank[s[0]]))
    return base, added


def _found(batches, model: SpanModel):
    written = lambda spans: ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            base, every = find_personal_data(text.as_py() or "", model)
            counts = [sum(kind == k for k, _, _ in base) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
        columns = zip(*rows) if rows else [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
        )


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data of every whole text, one row per document.

    n_email, n_ip, n_card and n_phone count the spans of the fixed patterns, and base_sha256 is a
    digest of them.  ``spans`` lists all spans as kind:start:end in code points, with those that
    the model adds: other ways to write the same, and secrets such as access tokens.  A missing
    text counts as empty; repeated rows are searched one by one; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_found, model=model or trained_model()),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )
