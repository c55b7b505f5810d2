"""Exported transformers: a tiny ONNX graph and a word-level tokenizer, both written here."""

import numpy as np
import pytest

from marketlens.inference import jobs
from marketlens.inference.models import HashingEncoder, OnnxClassifier, OnnxEncoder

TABLE = np.array([[0, 0, 0], [1, 0, 2], [0, 3, 1], [5, 1, 0]], dtype=np.float32)  # one row per token id
VOCAB = {"[PAD]": 0, "gain": 1, "loss": 2, "flat": 3}


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value) -> bytes:
    """One protobuf field: an integer, or a string, bytes or message with its length."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _tensor_info(name: str, kind: int, dims: list[str]) -> bytes:
    shape = b"".join(_field(1, _field(2, d)) for d in dims)
    return _field(1, name) + _field(2, _field(1, _field(1, kind) + _field(2, shape)))


def _graph(summed: bool) -> bytes:
    """Look up each token's row; ``summed`` adds the rows of a text up to one."""
    nodes = [_field(1, "table") + _field(1, "input_ids") + _field(2, "rows") + _field(4, "Gather")]
    if summed:
        axes = _field(1, "axes") + _field(8, 1) + _field(20, 7)
        keep = _field(1, "keepdims") + _field(3, 0) + _field(20, 2)
        nodes.append(_field(1, "rows") + _field(2, "sums") + _field(4, "ReduceSum") + _field(5, axes) + _field(5, keep))
    table = _field(1, TABLE.shape[0]) + _field(1, TABLE.shape[1]) + _field(2, 1) + _field(8, "table") + _field(9, TABLE.tobytes())
    out = _tensor_info("sums", 1, ["n", "d"]) if summed else _tensor_info("rows", 1, ["n", "t", "d"])
    graph = b"".join(_field(1, n) for n in nodes) + _field(2, "g") + _field(5, table)
    graph += _field(11, _tensor_info("input_ids", 7, ["n", "t"])) + _field(12, out)
    return _field(1, 7) + _field(7, graph) + _field(8, _field(1, "") + _field(2, 12))


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    folder = tmp_path_factory.mktemp("onnx")
    tokenizer = Tokenizer(WordLevel(VOCAB, unk_token="[PAD]"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(str(folder / "tokenizer.json"))
    (folder / "encoder.onnx").write_bytes(_graph(summed=False))
    (folder / "classifier.onnx").write_bytes(_graph(summed=True))
    return folder


def test_encoder_reads_whole_texts(files):
    encoder = OnnxEncoder(str(files / "encoder.onnx"), str(files / "tokenizer.json"), max_length=4, max_windows=2)
    short, long = encoder(["loss gain", "gain gain gain gain loss gain gain gain flat flat"])
    assert np.allclose(short, TABLE[2])
    # windows of 4, 4 and 2 tokens, each read by its first token
    assert np.allclose(long, (4 * TABLE[1] + 4 * TABLE[2] + 2 * TABLE[3]) / 10)
    assert encoder([""]).shape == (1, 3)


def test_texts_share_model_calls(files, monkeypatch):
    paths = str(files / "encoder.onnx"), str(files / "tokenizer.json")
    encoder, calls = OnnxEncoder(*paths, max_length=4), []
    run = encoder._run
    monkeypatch.setattr(encoder, "_run", lambda windows: calls.append(len(windows)) or run(windows))
    texts = [["gain", "loss flat", "", "flat flat loss"][i % 4] for i in range(16)]
    packed = encoder(texts)
    assert calls == [16]
    mixed = texts + ["loss " * 9 + "gain", None]
    assert np.allclose(encoder(mixed), np.vstack([OnnxEncoder(*paths, max_length=4)([t]) for t in mixed]))
    assert np.allclose(encoder(mixed)[:16], packed)
    first = OnnxEncoder(*paths, max_length=4, whole=False)(["flat " * 4 + "gain " * 4])
    assert np.allclose(first, TABLE[3])


def test_classifier_runs_on_executors(spark, files):
    model, tokenizer = str(files / "classifier.onnx"), str(files / "tokenizer.json")
    df = spark.createDataFrame([("gain loss",), ("flat",), ("loss",)], "text string")
    got = jobs.apply_model(df, "text", lambda: OnnxClassifier(model, tokenizer, (2, 0, 1)), "logits", 2).collect()
    expected = {"gain loss": [3, 1, 3], "flat": [0, 5, 1], "loss": [1, 0, 3]}
    assert {r.text: r.logits for r in got} == expected


def test_stand_in_encoder_counts_late_words():
    filler = "word " * 2000
    a, b = HashingEncoder()([filler + "gain", filler + "loss"])
    assert not np.allclose(a, b)
