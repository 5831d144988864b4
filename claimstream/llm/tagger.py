"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It labels fixed-length windows of characters.  Training takes texts with
labelled spans; :func:`examples` writes such texts for the kinds of personal
data that :mod:`claimstream.llm.personal_data` looks for.
"""

from __future__ import annotations

import random
import string
from functools import lru_cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
#: Tag 0 is outside; each kind has one tag for its first character and one for the others.
TAGS = 1 + 2 * len(KINDS)
WINDOW, HIDDEN = 64, 16

_SYMBOLS = string.punctuation + " \n"
_OTHER, _LOWER, _UPPER, _DIGIT, _PAD = range(5)
CLASSES = 5 + len(_SYMBOLS)
_CLASS_OF = np.full(128, _OTHER, np.int8)
for _chars, _number in ((string.ascii_lowercase, _LOWER), (string.ascii_uppercase, _UPPER), (string.digits, _DIGIT)):
    _CLASS_OF[[ord(c) for c in _chars]] = _number
_CLASS_OF[[ord(c) for c in _SYMBOLS]] = np.arange(5, CLASSES)


def classes(text: str) -> np.ndarray:
    """Kind of each character: a letter case, a digit, a certain symbol, or other; padded to a window."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], _LOWER)
    return np.concatenate((found, np.full(max(0, WINDOW - len(found)), _PAD)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Both directions run in step: the first half of each state array reads forwards, the other backwards."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        self.p = {"into": r.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN)), "state": r.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)),
                  "out": r.normal(0, 0.2, (2, HIDDEN, TAGS)), "tag": np.zeros(TAGS), "move": np.zeros((TAGS, TAGS))}
        self.p["into"][:, :, HIDDEN:2 * HIDDEN] += 1  # remember at first

    def _run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (direction, row, position, unit) of windows of character classes."""
        n, length = x.shape
        h, c = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        states = np.empty((2, n, length, HIDDEN))
        for t in range(length):
            seen = np.stack((x[:, t], x[:, length - 1 - t]))
            z = np.stack((self.p["into"][0][seen[0]], self.p["into"][1][seen[1]])) + h @ self.p["state"]
            gates = _sigmoid(z[:, :, :3 * HIDDEN])
            new, hold, show = gates[..., :HIDDEN], gates[..., HIDDEN:2 * HIDDEN], gates[..., 2 * HIDDEN:]
            value = np.tanh(z[:, :, 3 * HIDDEN:])
            before, c = c, hold * c + new * value
            bent = np.tanh(c)
            if keep is not None:
                keep.append((seen, h, before, new, hold, show, value, bent))
            h = show * bent
            states[0, :, t], states[1, :, length - 1 - t] = h[0], h[1]
        return states

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        return states[0] @ self.p["out"][0] + states[1] @ self.p["out"][1] + self.p["tag"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self._emissions(self._run(x))
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            reach = best[:, :, None] + self.p["move"]
            back.append(reach.argmax(axis=1))
            best = reach.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of tags ``y``."""
        n, length = x.shape
        kept: list = []
        states = self._run(x, kept)
        scores, move = self._emissions(states), self.p["move"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        error = np.exp(ahead + behind - total[:, None, None])
        both = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        g["move"] = both.sum(axis=(0, 1)) / n
        np.add.at(g["move"], (y[:, :-1], y[:, 1:]), -1 / n)
        np.add.at(error, (np.arange(n)[:, None], np.arange(length), y), -1)
        error /= n
        g["tag"] = error.sum(axis=(0, 1))
        g["out"] = np.einsum("dnth,ntk->dhk", states, error)
        above = np.einsum("ntk,dhk->dnth", error, self.p["out"])
        dh, dc = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        for t in range(length - 1, -1, -1):
            seen, before_h, before_c, new, hold, show, value, bent = kept[t]
            dh = dh + np.stack((above[0, :, t], above[1, :, length - 1 - t]))
            dc = dc + dh * show * (1 - bent ** 2)
            dz = np.concatenate((dc * value * new * (1 - new), dc * before_c * hold * (1 - hold),
                                 dh * bent * show * (1 - show), dc * new * (1 - value ** 2)), axis=2)
            g["state"] += before_h.transpose(0, 2, 1) @ dz
            for d in (0, 1):
                g["into"][d] += np.eye(CLASSES)[seen[d]].T @ dz[d]
            dh, dc = dz @ self.p["state"].transpose(0, 2, 1), dc * hold
        return g

    def train(self, labelled: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 3, rate: float = 0.02,
              seed: int = 5) -> Tagger:
        """Learn from texts of at most a window's length and their (kind, start, end) spans, by Adam."""
        x = np.stack([classes(text) for text, _ in labelled])
        y = np.zeros(x.shape, np.int64)
        for row, (_, spans) in enumerate(labelled):
            for kind, start, end in spans:
                y[row, start:end] = 2 + 2 * KINDS.index(kind)
                y[row, start] -= 1
        order, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(p) for k, p in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(x)), max(1, len(x) // 64)):
                step += 1
                for k, g in self.gradient(x[batch], y[batch]).items():
                    m[k] += 0.1 * (np.clip(g, -1, 1) - m[k])
                    v[k] += 0.01 * (np.clip(g, -1, 1) ** 2 - v[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def examples(count: int, seed: int = 11) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts of one window with their labelled spans: words around personal data in many
    notations, or around numbers and codes that are none.  Everything in them is made up."""
    r = random.Random(seed)
    digits = lambda n: "".join(r.choices(string.digits, k=n))
    word = lambda: "".join(r.choices("abcdefghiklmnoprstuwé", k=r.randint(1, 10)))
    code = lambda n: "".join(r.choices("0123456789abcdef", k=n))
    notations = {
        "email": [lambda: f"{word()}{r.choice(['', '.', '_'])}{digits(r.randint(0, 2))}@{word()}{r.choice(['', '.mail'])}"
                          f".{r.choice(['com', 'org', 'net', 'de'])}".replace("é", "e")],
        "ip": [lambda: ".".join(str(r.randint(0, 255)) for _ in range(4))],
        "card": [lambda: r.choice(["", " ", "-", "."]).join(["4" + digits(3), digits(4), digits(4), digits(4)])],
        "phone": [lambda: f"+{r.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
                  lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
                  lambda: f"+{r.randint(1, 99)} {digits(3)} {digits(3)} {digits(3)}",
                  lambda: f"+{r.randint(1, 99)}.{digits(3)}.{digits(3)}.{digits(4)}"],
    }
    harmless = [lambda: f"{r.randint(1, 9)}.{r.randint(0, 20)}", lambda: f"{r.randint(1900, 2030)}",
                lambda: f"{r.randint(2000, 2030)}-{r.randint(10, 12)}-{r.randint(10, 28)}",
                lambda: f"{word()}={code(18)}", lambda: f'= "{code(40)}"'[:44], lambda: f"#{digits(r.randint(3, 12))}",
                lambda: f"{r.randint(10, 23)}:{r.randint(10, 59)}", lambda: f"{digits(r.randint(1, 3))},{digits(3)}.00",
                lambda: "AK" + "".join(r.choices(string.ascii_uppercase + string.digits, k=18)),
                lambda: f"@{word()}", lambda: f"{digits(r.randint(1, 9))}", lambda: f"{digits(2)}-{digits(2)}"]
    made = []
    for _ in range(count):
        kind = r.choice([*KINDS, "phone", None, None])
        core = r.choice(notations[kind] if kind else harmless)()
        before = ""
        while len(before) < r.randint(0, WINDOW - 8):
            before += word() + r.choice([" ", " ", " ", ", ", ". ", "\n"])
        before = before[-max(0, WINDOW - len(core)):] if len(core) < WINDOW else ""
        before = "" if kind and before and before[-1] not in " \n" else before
        text = before + core
        while len(text) < WINDOW and r.random() < 0.9:
            text += r.choice([" ", " ", ". ", ", ", "\n"]) + word()
        if len(text[:WINDOW]) >= len(before) + len(core):
            made.append((text[:WINDOW], [(kind, len(before), len(before) + len(core))] if kind else []))
    return made


@lru_cache(maxsize=1)
def trained(count: int = 6000) -> Tagger:
    """The tagger fitted on ``count`` examples; the same every time."""
    return Tagger().train(examples(count), epochs=2)
