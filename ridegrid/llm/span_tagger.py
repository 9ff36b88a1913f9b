"""A character-level bidirectional LSTM with CRF transitions, in numpy.

The network reads windows of characters and scores a tag for each; the transition
matrix scores neighbouring tags.  Training maximises the probability of the labelled
tag sequence; decoding finds the best sequence.  All windows of a batch are computed
together, so the cost per character is a few matrix products.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

PAD = 0


def _ascii_classes() -> np.ndarray:
    """ASCII marks stand for themselves; all digits are one class, as are small letters and capitals."""
    classes = np.arange(128)
    for first, last in "09", "az", "AZ":
        classes[ord(first):ord(last) + 1] = ord(first)
    return classes


SPELT_MARK = re.compile(r"(?<![^\W_])(?:at|dot)(?![^\W_])", re.IGNORECASE)
ASCII_CLASSES = _ascii_classes()


def character_classes(text: str) -> np.ndarray:
    """Class of each character: what matters is the shape of a value, not its digits and letters.

    Padding is class 0, letters beyond ASCII 1, white space 2, anything else 3.  The
    words "at" and "dot" count as the marks that they may stand for.
    """
    text = SPELT_MARK.sub(lambda word: ("@" if len(word[0]) == 2 else ".") * len(word[0]), text)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(codes < 128, ASCII_CLASSES[np.minimum(codes, 127)], 1)
    found = np.where((codes >= 0x2000) & (codes < 0x3040), 3, found)
    found = np.where(codes >= 0x1F000, 3, found)
    return np.where(found < 4, np.where(codes < 128, 3, found), found).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Tagger:
    """Weights by name: for each direction ``x`` (class to gates) and ``h`` (state to gates), then ``out``, ``bias``, ``step``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, n_tags: int, hidden: int, seed: int) -> Tagger:
        rnd = np.random.default_rng(seed)
        w = {}
        for side in ("f", "b"):
            w[f"x{side}"] = rnd.normal(0, 0.3, (128, 4 * hidden))
            w[f"x{side}"][:, hidden:2 * hidden] += 1  # remember at first
            w[f"h{side}"] = rnd.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
        w |= {"out": rnd.normal(0, 0.2, (2 * hidden, n_tags)), "bias": np.zeros(n_tags), "step": np.zeros((n_tags, n_tags))}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _read(self, chars: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction for ``chars`` (windows by length), time first."""
        wx, wh = self.weights[f"x{side}"], self.weights[f"h{side}"]
        hidden = wh.shape[0]
        n, length = chars.shape
        h = c = np.zeros((n, hidden), np.float32)
        states, trace = np.empty((length, n, hidden), np.float32), []
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            gates = wx[chars[:, t]] + h @ wh
            ifo = sigmoid(gates[:, :3 * hidden])
            i, f, o = ifo[:, :hidden], ifo[:, hidden:2 * hidden], ifo[:, 2 * hidden:]
            g = np.tanh(gates[:, 3 * hidden:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            if keep:
                trace.append((t, h, before, i, f, o, g, squashed))
            h = o * squashed
            states[t] = h
        return states, trace

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores, time first."""
        states = np.concatenate([self._read(chars, side, False)[0] for side in "fb"], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tag of each character, windows first."""
        scores, step = self.emissions(chars), self.weights["step"]
        best, back = scores[0], []
        for emission in scores[1:]:
            through = best[:, :, None] + step
            back.append(through.argmax(1))
            best = through.max(1) + emission
        tags = [best.argmax(1)]
        rows = np.arange(len(chars))
        for pointer in reversed(back):
            tags.append(pointer[rows, tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` per window, and its gradient by weight."""
        w = self.weights
        (forward, trace_f), (backward, trace_b) = self._read(chars, "f", True), self._read(chars, "b", True)
        states = np.concatenate([forward, backward], axis=2)
        scores = states @ w["out"] + w["bias"]
        length, n, n_tags = scores.shape
        gold = tags.T
        # Forward-backward over the tag lattice.
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["step"], 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(w["step"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - whole[None, :, None])
        d_step = np.zeros_like(w["step"])
        for t in range(1, length):
            d_step += np.exp(ahead[t - 1][:, :, None] + w["step"] + (scores[t] + behind[t])[:, None, :]
                             - whole[:, None, None]).sum(0)
        rows, times = np.arange(n), np.arange(length)[:, None]
        picked = scores[times, rows, gold].sum() + w["step"][gold[:-1], gold[1:]].sum()
        d_scores[times, rows, gold] -= 1
        np.subtract.at(d_step, (gold[:-1], gold[1:]), 1)

        grads = {"step": d_step, "bias": d_scores.sum((0, 1)), "out": np.tensordot(states, d_scores, ([0, 1], [0, 1]))}
        d_states = d_scores @ w["out"].T
        hidden = w["hf"].shape[0]
        for side, trace, part in (("f", trace_f, d_states[:, :, :hidden]), ("b", trace_b, d_states[:, :, hidden:])):
            wh, dx = w[f"h{side}"], np.zeros_like(w[f"x{side}"])
            dh_w, dh, dc = np.zeros_like(wh), np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32)
            for t, h_before, c_before, i, f, o, g, squashed in reversed(trace):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o),
                                        dc * i * (1 - g ** 2)], axis=1)
                np.add.at(dx, chars[:, t], gates)
                dh_w += h_before.T @ gates
                dh, dc = gates @ wh.T, dc * f
            grads |= {f"x{side}": dx, f"h{side}": dh_w}
        return float(whole.sum() - picked) / n, {k: v / n for k, v in grads.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int, batch: int, rate: float, seed: int) -> None:
        """Train on labelled windows with Adam, the rate falling to a tenth over the epochs."""
        rnd = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, total = 0, epochs * -(-len(chars) // batch)
        for _ in range(epochs):
            order = rnd.permutation(len(chars))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                _, grads = self.gradients(chars[chosen], tags[chosen])
                steps += 1
                norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
                now = rate * (1 - 0.9 * steps / total)
                for k, g in grads.items():
                    g = g * min(1.0, 5 / max(norm, 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g ** 2
                    self.weights[k] -= (now * first[k] / (1 - 0.9 ** steps)
                                        / (np.sqrt(second[k] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)
