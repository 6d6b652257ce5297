"""Save and load trained models as JSON, so later batches of a corpus are scored with the same model.

Model size is bounded by the hyperparameters, not by the corpus. Loading a file never executes code from it.
"""

import json
from dataclasses import asdict
from typing import TypeVar

import numpy as np

from reelmart.sources.folders import Folder

Model = TypeVar("Model")


def save_model(model: object, file: Folder) -> None:
    """Serialize a dataclass model to a new file. Raises ``FileExistsError`` if the file already exists."""
    if file.exists():
        raise FileExistsError(f"{file.path} already exists")
    content = {"kind": type(model).__name__, "fields": asdict(model)}
    file.write_bytes(json.dumps(content, default=_as_list).encode())


def load_model(model_class: type[Model], file: Folder) -> Model:
    """Load a saved model with ``model_class.from_fields``. Raises ``ValueError`` if the model type differs."""
    content = json.loads(file.spark.read.text(file.path, wholetext=True).first()[0])
    if content.get("kind") != model_class.__name__:
        raise ValueError(f"{file.path} holds no {model_class.__name__}")
    return model_class.from_fields(**content["fields"])


def _as_list(values: np.ndarray | frozenset) -> list:
    return sorted(values) if isinstance(values, frozenset) else values.tolist()
