"""A small text classifier in numpy: a bidirectional gated recurrent network
with attention pooling, reading words by their hash and by their characters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fleetgold.llm.text import Words, mix, ranges, span_hashes

GRAM = 5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # exp(100) is infinite in single precision, and 1 / inf is right
        y = np.exp(-x)
    y += 1
    return np.reciprocal(y, out=y)


@dataclass
class Vocabulary:
    """The distinct words of some texts: place in the word table, and places
    of their character runs, ``first[i]:first[i + 1]`` for word i."""

    word: np.ndarray
    grams: np.ndarray
    first: np.ndarray


def vocabulary(words: Words, byte_map: np.ndarray, values: np.ndarray, word_slots: int, gram_slots: int) -> tuple[Vocabulary, np.ndarray]:
    """The distinct words, and for each word its place among them."""
    hashes = span_hashes(values[byte_map][words.data], words.starts, words.ends)
    distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    start, end = words.starts[at], words.ends[at]
    size = end - start
    inner = np.maximum(size - GRAM + 1, 1)
    # All runs of five bytes, and the first and the last again as such.
    low = ranges(start, inner)
    high = np.minimum(low + GRAM, np.repeat(end, inner))
    heads, tails = np.minimum(start + GRAM, end), np.maximum(end - GRAM, start)
    folded = values[byte_map][words.data]
    runs = span_hashes(folded, np.concatenate([low, start, tails]), np.concatenate([high, heads, end]))
    runs[len(low):] = mix(runs[len(low):] + np.repeat(np.array([1, 2], np.uint64), len(start)))
    owner = np.concatenate([np.repeat(np.arange(len(at)), inner), np.arange(len(at)), np.arange(len(at))])
    order = np.argsort(owner, kind="stable")
    return Vocabulary((distinct % np.uint64(word_slots)).astype(np.int64), (runs[order] % np.uint64(gram_slots)).astype(np.int64),
                      np.append(0, np.cumsum(inner + 2))), inverse


def windows_of(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all words of each text: text and first word in
    it. Neighbours share a quarter; the last window ends with the text."""
    step = size * 3 // 4
    n = np.maximum(-(-(counts - size) // step), 0) + 1
    text = np.repeat(np.arange(len(counts)), n)
    at = np.minimum(ranges(np.zeros(len(n), np.int64), n) * step, np.maximum(counts - size, 0)[text])
    return text, at


class BiGRU:
    """``p`` holds the parameters: word and character tables ``E`` and ``C``;
    for each direction input weights, recurrent weights and bias; attention
    ``a``; output ``o`` and ``c``."""

    def __init__(self, hidden: int = 8, width: int = 12, word_slots: int = 1 << 15, gram_slots: int = 1 << 15, window: int = 32,
                 dtype: type = np.float32, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(dtype)
        self.hidden, self.window, self.word_slots, self.gram_slots = hidden, window, word_slots, gram_slots
        self.p = {"E": normal(word_slots, width, scale=0.05), "C": normal(gram_slots, width, scale=0.05), "a": normal(2 * hidden, scale=0.3),
                  "o": normal(2 * hidden, scale=0.5), "c": np.zeros(1, dtype)}
        for d in "fb":
            self.p |= {f"W{d}": normal(width, 3 * hidden, scale=width**-0.5), f"U{d}": normal(hidden, 3 * hidden, scale=hidden**-0.5),
                       f"B{d}": np.zeros(3 * hidden, dtype)}

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """One vector for each distinct word."""
        if not len(v.word):
            return self.p["E"][:0]
        sums = np.add.reduceat(self.p["C"][v.grams], v.first[:-1])
        return self.p["E"][v.word] + sums / np.diff(v.first)[:, None].astype(sums.dtype)

    def _steps(self, d: str, table: np.ndarray, ids: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states of one direction, step by step. Word -1 leaves the state as it is."""
        h = self.hidden
        U, state = self.p[f"U{d}"], np.zeros((len(ids), self.hidden), table.dtype)
        out = np.empty((ids.shape[1], len(ids), h), table.dtype)
        steps, full = np.ascontiguousarray(ids.T), mask.all(0)
        for t in range(ids.shape[1]) if d == "f" else range(ids.shape[1] - 1, -1, -1):
            x, u = table.take(steps[t], 0), state @ U
            gates = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
            r, z = gates[:, :h], gates[:, h:]
            n = np.tanh(x[:, 2 * h:] + r * u[:, 2 * h:])
            if not full[t]:
                z[~mask[:, t]] = 1
            if keep is not None:
                keep.append((t, state, r, z, n, u[:, 2 * h:]))
            state = n + z * (state - n)
            out[t] = state
        return out

    def forward(self, vectors: np.ndarray, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; ``ids`` are places in ``vectors``, or -1."""
        mask = ids >= 0
        states = np.concatenate([self._steps(d, vectors @ self.p[f"W{d}"] + self.p[f"B{d}"], ids, mask, None if keep is None else keep.setdefault(d, []))
                                 for d in "fb"], 2)
        weight = np.where(mask.T, states @ self.p["a"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled, "mask": mask}
        return pooled @ self.p["o"] + self.p["c"][0]

    def gradients(self, v: Vocabulary, ids: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over windows, and its gradient for every parameter."""
        p, h, keep = self.p, self.hidden, {}
        vectors = self.inputs(v)
        prob = _sigmoid(self.forward(vectors, ids, keep))
        loss = -np.mean(np.where(target > 0, np.log(prob + 1e-12), np.log(1 - prob + 1e-12)))
        d_logit = ((prob - target) / len(ids)).astype(vectors.dtype)
        states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
        g = {"o": pooled.T @ d_logit, "c": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["o"]
        d_weight = (states * d_pooled).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["a"] = np.einsum("tb,tbk->k", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * p["a"]
        d_vectors = np.zeros_like(vectors)
        for d, own in (("f", d_states[:, :, :h]), ("b", d_states[:, :, h:])):
            g[f"U{d}"], d_table, back = np.zeros_like(p[f"U{d}"]), np.zeros((len(vectors), 3 * h), vectors.dtype), np.zeros((len(ids), h), vectors.dtype)
            for t, before, r, z, n, u in reversed(keep[d]):
                back = back + own[t]
                on = keep["mask"][:, t, None]
                d_z = np.where(on, back * (before - n) * z * (1 - z), 0)
                d_n = back * (1 - z) * (1 - n * n)
                d_r = d_n * u * r * (1 - r)
                d_u = np.concatenate([d_r, d_z, d_n * r], 1)
                g[f"U{d}"] += before.T @ d_u
                seen = on[:, 0]
                np.add.at(d_table, ids[seen, t], np.concatenate([d_r, d_z, d_n], 1)[seen])
                back = back * z + d_u @ p[f"U{d}"].T
            g[f"W{d}"], g[f"B{d}"] = vectors.T @ d_table, d_table.sum(0)
            d_vectors += d_table @ p[f"W{d}"].T
        g["E"], g["C"] = np.zeros_like(p["E"]), np.zeros_like(p["C"])
        np.add.at(g["E"], v.word, d_vectors)
        share = np.diff(v.first)
        np.add.at(g["C"], v.grams, np.repeat(d_vectors / share[:, None].astype(vectors.dtype), share, 0))
        return float(loss), g
