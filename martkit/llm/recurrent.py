"""A gated recurrent network over word numbers, with a class-factored softmax, in numpy.

The probability of a word is that of its class times that of the word within the
class.  Frequent words have classes with a softmax over their words; the classes of
rarer words only have their own probability here, and the words in them share it by
their counts, which the caller adds.
"""

from __future__ import annotations

import numpy as np

#: Words in a class that has a softmax of its own.
CLASS_WORDS = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row at the chosen place; ``x`` is overwritten."""
    x -= x.max(-1, keepdims=True)
    out = x[np.arange(len(x)), chosen]
    return out - np.log(np.exp(x, out=x).sum(-1))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place."""
    x -= x.max(-1, keepdims=True)
    x -= np.log(np.exp(x).sum(-1, keepdims=True))
    return np.exp(x, out=x)


class Network:
    """``inputs`` word numbers can be read.  Word w < words*CLASS_WORDS is in class w // CLASS_WORDS;
    any number from there on is a class of rarer words by itself.  Word 0 ends a document."""

    def __init__(self, full: int, rare: int, hidden: int = 24, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.full, self.hidden = full, hidden
        inputs, classes = full * CLASS_WORDS + rare, full + rare
        small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "read": small(inputs, 3 * hidden), "turn": small(hidden, 3 * hidden) * 2,
            "classes": small(hidden, classes) * 0, "class_bias": np.zeros(classes, np.float32),
            "words": small(full, hidden, CLASS_WORDS) * 0, "word_bias": np.zeros((full, CLASS_WORDS), np.float32),
        }

    def start_from(self, counts: np.ndarray) -> None:
        """Make the untrained network give each word its share of ``counts``, a number per input."""
        counts = counts + 0.1
        frequent = counts[: self.full * CLASS_WORDS].reshape(self.full, CLASS_WORDS)
        by_class = np.concatenate([frequent.sum(1), counts[self.full * CLASS_WORDS :]])
        self.weights["class_bias"] = np.log(by_class / by_class.sum()).astype(np.float32)
        self.weights["word_bias"] = np.log(frequent / frequent.sum(1, keepdims=True)).astype(np.float32)

    def _classes(self, word: np.ndarray) -> np.ndarray:
        edge = self.full * CLASS_WORDS
        return np.where(word < edge, word // CLASS_WORDS, word - edge + self.full)

    def _within(self, states: np.ndarray, klass: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Scores of the words of its class, for each word that has such; their positions, by class; and each class's part of these."""
        order = np.argsort(klass, kind="stable")
        edges = np.searchsorted(klass[order], np.arange(self.full + 1))
        at = order[: edges[-1]]
        parts = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges))]
        scores, states = self.weights["word_bias"][klass[at]], states[at]
        for c, part in parts:
            scores[part] += states[part] @ self.weights["words"][c]
        return scores, at, parts

    def run(self, read: np.ndarray, state: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States after each of the words ``read`` (steps by texts), and the last one."""
        w, h = self.weights, self.hidden
        out = np.empty((*read.shape, h), np.float32)
        for t in range(len(read)):
            x, a = w["read"][read[t]], state @ w["turn"]
            gates = _sigmoid(x[:, : 2 * h] + a[:, : 2 * h])
            r, z = gates[:, :h], gates[:, h:]
            n = np.tanh(x[:, 2 * h :] + r * a[:, 2 * h :])
            if keep is not None:
                keep.append((state, r, z, n, a[:, 2 * h :]))
            state = n + z * (state - n)
            out[t] = state
        return out, state

    def log_probability(self, states: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, or of its class's where that is all there is."""
        w, klass = self.weights, self._classes(word)
        out = _log_chance(states @ w["classes"] + w["class_bias"], klass)
        scores, at, _ = self._within(states, klass)
        out[at] += _log_chance(scores, word[at] % CLASS_WORDS)
        return out

    def slopes(self, read: np.ndarray, word: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, back to its beginning only, and the last state."""
        w, h, kept = self.weights, self.hidden, []
        states, last = self.run(read, state, kept)
        flat, target = states.reshape(-1, h), word.ravel()
        klass = self._classes(target)
        wrong = _softmax(flat @ w["classes"] + w["class_bias"])
        wrong[np.arange(len(target)), klass] -= 1
        wrong /= len(target)
        g = {k: np.zeros_like(v) for k, v in w.items() if k in ("words", "word_bias", "turn", "read")}
        g["classes"], g["class_bias"] = flat.T @ wrong, wrong.sum(0)
        back = wrong @ w["classes"].T
        scores, at, parts = self._within(flat, klass)
        off, sorted_states = _softmax(scores), flat[at]
        off[np.arange(len(at)), target[at] % CLASS_WORDS] -= 1
        off /= len(target)
        more = np.empty_like(sorted_states)
        for c, part in parts:
            g["words"][c], g["word_bias"][c] = sorted_states[part].T @ off[part], off[part].sum(0)
            more[part] = off[part] @ w["words"][c].T
        back[at] += more
        back = back.reshape(states.shape)
        into = np.empty((*read.shape, 3 * h), np.float32)
        turn = np.empty((len(state), 3 * h), np.float32)
        carried = np.zeros_like(state)
        for t in reversed(range(len(read))):
            before, r, z, n, a = kept[t]
            d, rest = back[t] + carried, 1 - z
            dn = d * rest
            dn *= 1 - n * n
            dr = dn * a
            dr *= r
            dr *= 1 - r
            dz = before - n
            dz *= d
            dz *= z
            dz *= rest
            into[t, :, :h], into[t, :, h : 2 * h], into[t, :, 2 * h :] = dr, dz, dn
            turn[:, : 2 * h] = into[t, :, : 2 * h]
            np.multiply(dn, r, out=turn[:, 2 * h :])
            g["turn"] += before.T @ turn
            d *= z
            d += turn @ w["turn"].T
            carried = d
        order = np.argsort(read.ravel(), kind="stable")
        seen, first = np.unique(read.ravel()[order], return_index=True)
        g["read"][seen] = np.add.reduceat(into.reshape(-1, 3 * h)[order], first, axis=0)
        return g, last

    def train(self, words: np.ndarray, streams: int = 128, steps: int = 16, rate: float = 0.006) -> None:
        """Learn from documents end to end, each closed by word 0, by Adam over truncated windows.

        The words are read as parallel streams; the state goes on from window to
        window, and is cleared where a document begins.
        """
        streams = max(1, min(streams, len(words) // (2 * steps)))
        length = len(words) // streams
        if length < 2:
            return
        word = words[: streams * length].reshape(streams, length).T
        read = np.concatenate([np.zeros((1, streams), word.dtype), word[:-1]])
        state = np.zeros((streams, self.hidden), np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for k, at in enumerate(range(0, length, steps), 1):
            g, state = self.slopes(read[at : at + steps], word[at : at + steps], state)
            state = state * (word[min(at + steps, length) - 1] != 0)[:, None]
            for name, slope in g.items():
                step = slope - mean[name]
                step *= 0.1
                mean[name] += step
                slope *= slope
                slope -= square[name]
                slope *= 0.01
                square[name] += slope
                size = np.sqrt(np.divide(square[name], 1 - 0.99**k, out=slope), out=slope)
                size += 1e-6
                np.divide(mean[name], 1 - 0.9**k, out=step)
                step *= rate
                step /= size
                self.weights[name] -= step

    def score(self, words: np.ndarray, ends: np.ndarray, together: int = 1024, steps: int = 32) -> np.ndarray:
        """Log probability of each whole document, the state carried from window to window.

        Document i is words[ends[i]:ends[i+1]], closed by word 0.
        """
        size = np.diff(ends)
        order = np.argsort(-size, kind="stable")
        total = np.zeros(len(size))
        for low in range(0, len(order), together):
            group = order[low : low + together]
            state = np.zeros((len(group), self.hidden), np.float32)
            last = np.zeros(len(group), words.dtype)
            for at in range(0, int(size[group[0]]), steps):
                active = int(np.searchsorted(-size[group], -at))  # documents that go on
                who = group[:active]
                span = np.arange(at, min(at + steps, int(size[who[0]])))
                there = span[:, None] < size[who]
                word = words[np.where(there, ends[who] + span[:, None], 0)]
                read = np.concatenate([last[None, :active], word[:-1]])
                states, state = self.run(read, state[:active])
                last = word[-1]
                place = np.broadcast_to(np.arange(active), there.shape)[there]
                total[who] += np.bincount(place, self.log_probability(states[there], word[there]), active)
        return total

    def packed(self) -> bytes:
        return b"".join(v.astype(np.float32).tobytes() for v in self.weights.values())

    def unpack(self, packed: bytes) -> None:
        values, at = np.frombuffer(packed, np.float32), 0
        for name, old in self.weights.items():
            self.weights[name] = values[at : at + old.size].reshape(old.shape).copy()
            at += old.size
