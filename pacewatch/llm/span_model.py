"""A semi-Markov conditional random field that finds typed spans in short stretches of text."""

from __future__ import annotations

import re
import zlib

import numpy as np

TOKENS = re.compile(r"[^\W_]+|.", re.DOTALL)
#: Tokens of a span at most.
LONGEST = 16
#: Features are hashed to so many weights per type.
WEIGHTS = 1 << 13


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check sum of card numbers."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def span_features(span: str, before: str) -> list[int]:
    """Features of a whole candidate span and the word before it, as places among the weights."""
    digits = "".join(filter(str.isdecimal, span))
    groups = re.findall(r"\d+", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", span))
    mixed = re.sub(r"(?:a9|9a)[a9]*", "x", shape)
    letters = mixed != mixed.replace("a", "").replace("x", "")
    checked = 12 <= len(digits) <= 19 and luhn(digits)
    octets = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    features = (
        f"shape {mixed[:24]}", f"digits {mixed[:24] if letters else len(digits)}",
        f"groups {mixed[:1] if letters else '-'.join(str(len(g)) for g in groups[:8])}",
        f"size {min(len(span), 40) // 4} {mixed[:3]}", f"before {before.lower()[-12:]} {mixed[:1]}",
        f"checked {checked} {len(digits) > 11} {letters}", f"octets {octets} {'.' in span} {letters}",
        f"mail {span.count('@')} {bool(re.search('@.+[.]', span))} {span[-1:].isalnum()} {' ' in span}",
    )
    return [zlib.crc32(f.encode("utf-8", "replace")) % WEIGHTS for f in features]


def _total(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class SpanModel:
    """Types of spans, their weights and the affinity of neighbouring segments.

    A text is cut into segments: single tokens outside of any span (type 0) and spans of up to
    LONGEST tokens.  Dynamic programming over all cuts sums or maximises their scores.
    """

    def __init__(self, kinds: list[str]):
        self.kinds = ["", *kinds]
        self.weights = np.zeros((WEIGHTS, len(self.kinds)))
        self.follow = np.zeros((len(self.kinds), len(self.kinds)))

    def _segments(self, text: str):
        """Token ends, and for each segment its first token, its end and its features."""
        tokens = TOKENS.findall(text)
        ends = np.cumsum([0, *map(len, tokens)])
        starts, stops, features, before = [], [], [], ""
        for i, token in enumerate(tokens):
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
                if j > i + 1 and (token.isspace() or "\n" in tokens[j - 1]):
                    break
                if j == i + 1 or not tokens[j - 1].isspace():
                    starts.append(i)
                    stops.append(j)
                    features.append(span_features(text[ends[i] : ends[j]], before))
            if token.isalnum():
                before = token
        return ends, np.array(starts), np.array(stops), np.array(features)

    def _scores(self, starts, stops, features) -> np.ndarray:
        scores = self.weights[features].sum(axis=1)
        scores[stops - starts > 1, 0] = -1e9  # outside of spans, tokens stand alone
        return scores

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 4, step: float = 0.2, seed: int = 0):
        """Raise the likelihood of the right cuts of (text, spans) examples by gradient steps."""
        prepared = []
        for text, spans in examples:
            ends, starts, stops, features = self._segments(text)
            right = np.zeros(len(starts), int) - 1
            wanted = {(a, b): self.kinds.index(kind) for kind, a, b in spans}
            inside = {c for a, b in wanted for c in range(a, b)}
            for s, (i, j) in enumerate(zip(starts, stops)):
                if (ends[i], ends[j]) in wanted:
                    right[s] = wanted[ends[i], ends[j]]
                elif j == i + 1 and ends[i] not in inside:
                    right[s] = 0
            prepared.append((starts, stops, features, right))
        random = np.random.default_rng(seed)
        for turn in range(rounds):
            for k in random.permutation(len(prepared)):
                self._learn(*prepared[k], step / (1 + turn))
        return self

    def _learn(self, starts, stops, features, right, step):
        n, scores = stops.max(), self._scores(starts, stops, features)
        by_end = [np.flatnonzero(stops == j) for j in range(n + 1)]
        by_start = [np.flatnonzero(starts == i) for i in range(n + 1)]
        ahead, behind = np.full((n + 1, len(self.kinds)), -1e9), np.zeros((n + 1, len(self.kinds)))
        ahead[0, 0] = 0
        into, out = np.full_like(ahead, -1e9), np.full_like(ahead, -1e9)
        for j in range(n + 1):
            if j:
                ahead[j] = _total(into[starts[by_end[j]]] + scores[by_end[j]], 0)
            into[j] = _total(ahead[j][:, None] + self.follow, 0)
        for i in range(n - 1, -1, -1):
            out[i] = _total(scores[by_start[i]] + behind[stops[by_start[i]]], 0)
            behind[i] = _total(self.follow + out[i], 1)
        everything = _total(ahead[n], 0)
        change = -np.exp(into[starts] + scores + behind[stops] - everything)
        chosen = np.flatnonzero(right >= 0)
        change[chosen, right[chosen]] += 1
        pairs = -sum(np.exp(ahead[i][:, None] + self.follow + out[i] - everything) for i in range(n))
        kinds = [0, *right[chosen]]
        np.add.at(pairs, (kinds[:-1], kinds[1:]), 1)
        np.add.at(self.weights, features, step * change[:, None, :])
        self.follow += step * pairs

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """The spans of the best cut of a text: kind, start, end."""
        ends, starts, stops, features = self._segments(text)
        if not len(starts):
            return []
        scores = self._scores(starts, stops, features)
        best, back = np.full((len(ends), len(self.kinds)), -1e9), {}
        best[0, 0] = 0
        order = np.argsort(stops, kind="stable")
        for segments in np.split(order, np.flatnonzero(np.diff(stops[order])) + 1):
            j = stops[segments[0]]
            reached = best[starts[segments]][:, :, None] + self.follow
            total = reached.max(axis=1) + scores[segments]
            for kind, s in enumerate(total.argmax(axis=0)):
                best[j, kind] = total[s, kind]
                back[j, kind] = (starts[segments[s]], reached[s, :, kind].argmax())
        found, j, kind = [], len(ends) - 1, int(best[-1].argmax())
        while j:
            i, earlier = back[j, kind]
            if kind:
                found.append((self.kinds[kind], int(ends[i]), int(ends[j])))
            j, kind = i, earlier
        return found[::-1]
