"""Text models usable on executors.

``HashingEncoder`` and ``LexiconClassifier`` are deterministic stand-ins so the
jobs run where no pretrained weights are available: they are NOT the financial
encoder or sentiment network, only shape-compatible substitutes.  ``OnnxEncoder``
and ``OnnxClassifier`` run a user's exported transformer with its tokenizer file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import xxhash

EMBED_DIM = 768
_WORD = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Stand-in encoder: signed feature hashing of lower-cased words, L2-normalised.

    With ``max_length``, only that many words are read, as a transformer that is given one
    window would.
    """

    def __init__(self, dim: int = EMBED_DIM, max_length: int | None = None):
        self.dim, self.max_length = dim, max_length

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            for w in _WORD.findall((t or "").lower())[: self.max_length]:
                h = xxhash.xxh64_intdigest(w)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
        return out


# Stand-in cue words for the substitute classifier (positive, then negative).
POSITIVE_CUES = ("gain", "gains", "rally", "rose", "surge", "record", "growth", "recovery", "beat", "upgrade")
NEGATIVE_CUES = ("loss", "losses", "drop", "fell", "fears", "warning", "recession", "slump", "downgrade", "weak")


class LexiconClassifier:
    """Stand-in three-class classifier: logits (positive, negative, neutral) from cue counts."""

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), 3), dtype=np.float32)
        for i, t in enumerate(texts):
            words = _WORD.findall((t or "").lower())
            pos = sum(w in POSITIVE_CUES for w in words)
            neg = sum(w in NEGATIVE_CUES for w in words)
            out[i] = (pos, neg, 1.0)
        return out


class OnnxEncoder:
    """First-token vector of the last hidden layer of an exported transformer.

    A text longer than ``max_length`` tokens is read in consecutive windows of that
    length; its vector is the mean over windows, weighted by their token counts.  With
    ``whole=False`` only its first window is read.  Windows of all texts of a call are run
    together, ``max_windows`` at a time and sorted by length, so that little is padded.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 512, max_windows: int = 16, whole: bool = True):
        import onnxruntime as ort
        from tokenizers import Tokenizer

        self.session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.padding = (self.tokenizer.padding or {}).get("pad_id", 0)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(max_length)
        self.max_windows, self.whole = max_windows, whole

    def _run(self, windows: list) -> np.ndarray:
        # texts without any token are read as one padding token
        shape = len(windows), max(1, *(len(w.ids) for w in windows))
        feeds = {"input_ids": np.full(shape, self.padding), "attention_mask": np.zeros(shape, int), "token_type_ids": np.zeros(shape, int)}
        for row, w in enumerate(windows):
            for name, values in zip(feeds, (w.ids, w.attention_mask, w.type_ids)):
                feeds[name][row, : len(values)] = values
        names = {i.name for i in self.session.get_inputs()}
        return self._vectors(self.session.run(None, {k: v for k, v in feeds.items() if k in names})[0])

    def _vectors(self, output: np.ndarray) -> np.ndarray:
        return output[:, 0, :]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        read = self.tokenizer.encode_batch([t or "" for t in texts])
        windows = [(i, w) for i, text in enumerate(read) for w in (text, *(text.overflowing if self.whole else ()))]
        windows.sort(key=lambda pair: len(pair[1].ids))
        total, weight = 0.0, np.zeros(len(texts))
        for low in range(0, len(windows), self.max_windows):
            of, batch = zip(*windows[low : low + self.max_windows])
            share = np.zeros((len(texts), len(batch)))
            share[of, range(len(batch))] = [max(len(w.ids), 1) for w in batch]
            total = total + share @ self._run(batch)
            weight += share.sum(axis=1)
        return (total / weight[:, None]).astype(np.float32)


class OnnxClassifier(OnnxEncoder):
    """Logits of an exported three-class sequence classifier, ordered (positive, negative, neutral)."""

    def __init__(self, model_path: str, tokenizer_path: str, label_order: tuple[int, int, int] = (0, 1, 2),
                 max_length: int = 512):
        super().__init__(model_path, tokenizer_path, max_length)
        self.order = list(label_order)

    def _vectors(self, output: np.ndarray) -> np.ndarray:
        return output[:, self.order]
