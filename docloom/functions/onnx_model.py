"""A ``TextModel`` backed by a pretrained ONNX sentence encoder. Requires ``onnxruntime`` and ``tokenizers``."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np


class OnnxModel:
    """``folder`` holds ``model.onnx`` and ``tokenizer.json`` on every executor, for example through ``--archives``.

    The network must return one vector per token. A text's vector is the mean over all its tokens: one that is longer
    than ``window`` tokens is read in several windows, not cut.
    """

    def __init__(self, folder: str, window: int = 256):
        self.folder, self.window = folder, window

    def __getstate__(self) -> dict:
        """Pickle only the configuration; each task loads the model files once on the executor."""
        return {"folder": self.folder, "window": self.window}

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        encoded = (
            [encoding, *encoding.overflowing]
            for encoding in map(self._tokenizer.encode, texts)
        )
        return np.array(
            [
                np.vstack([self._token_vectors(w) for w in windows]).mean(axis=0)
                for windows in encoded
            ]
        )

    def _token_vectors(self, window) -> np.ndarray:
        features = {
            "input_ids": window.ids,
            "attention_mask": window.attention_mask,
            "token_type_ids": window.type_ids,
        }
        inputs = {
            spec.name: np.array([features[spec.name]], np.int64)
            for spec in self._network.get_inputs()
        }
        return self._network.run(None, inputs)[0][0]

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)
        return tokenizer

    @cached_property
    def _network(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            f"{self.folder}/model.onnx", options, ["CPUExecutionProvider"]
        )
