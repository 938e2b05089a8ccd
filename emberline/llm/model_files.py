"""Saving what was learned or proved once, to apply it to other corpora in other applications.

A saved model is a folder on any file system that Spark can reach. `model.json` has its structure
and numbers, and Parquet tables have its arrays and any counts that grow with the corpus. Nothing
is pickled, so loading a model runs no code from its files.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.llm.boosting import Forest
from emberline.llm.language_id import LanguageIdentifier
from emberline.llm.lexicon import Lexicon
from emberline.llm.lm_scoring import LanguageModel
from emberline.llm.log_bilinear import NormalisedModel, Shape
from emberline.llm.quality_rules import LabelModel, Rule
from emberline.llm.stages import require_path_absent
from emberline.llm.token_counts import WholeTokens
from emberline.sources.folders import Folder

# Raise this whenever features, hashes or fields change their meaning.
FORMAT_VERSION = 1
METADATA_FILE = "model.json"
PARTS_TABLE = "parts"

MODEL_CLASSES = (Forest, LabelModel, LanguageIdentifier, LanguageModel, WholeTokens)
CLASS_REGISTRY = {
    kind.__name__: kind
    for kind in (*MODEL_CLASSES, Lexicon, NormalisedModel, Rule, Shape)
}

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write one of the `MODELS` to a new folder, which can't be loaded until it is complete."""
    if not isinstance(model, MODEL_CLASSES):
        raise TypeError(f"a {type(model).__name__} is not a model")
    require_path_absent(spark, path)
    parts: dict[str, bytes] = {}

    def described(value: object, name: str) -> object:
        if is_dataclass(value):
            own = {field.name: getattr(value, field.name) for field in fields(value)}
            members = {
                key: described(member, f"{name}.{key}") for key, member in own.items()
            }
            return {"kind": type(value).__name__, "members": members}
        if isinstance(value, tuple):
            return [
                described(item, f"{name}.{place}") for place, item in enumerate(value)
            ]
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
            return {"kind": "table", "name": name}
        if isinstance(value, np.ndarray | pa.Array | bytes):
            kind, parts[name] = _serialise_value(value)
            return {"kind": kind, "name": name}
        return value

    description = json.dumps(
        {"version": FORMAT_VERSION, **described(model, "model")}, indent=1
    )
    table = pa.table({"name": list(parts), "data": list(parts.values())})
    spark.createDataFrame(table).write.parquet(f"{path}/{PARTS_TABLE}")
    Folder(spark, path).write_text(METADATA_FILE, description)


def load_model(spark: SparkSession, path: str, kind: type[Model]) -> Model:
    """The model in a folder, which must be of this `kind`. Its tables are read where they lie."""
    folder = Folder(spark, path)
    if not folder.child(METADATA_FILE).exists():
        raise FileNotFoundError(f"no complete model has been saved to {path}")
    description = json.loads(folder.read_text(METADATA_FILE))
    if (description["kind"], description["version"]) != (kind.__name__, FORMAT_VERSION):
        raise ValueError(
            f"{path} holds a {description['kind']} of version {description['version']}, "
            f"not a {kind.__name__} of version {FORMAT_VERSION}"
        )
    table = spark.read.parquet(f"{path}/{PARTS_TABLE}").toArrow()
    parts = dict(zip(table["name"].to_pylist(), table["data"].to_pylist(), strict=True))

    def restored(value: object) -> object:
        match value:
            case {"kind": name, "members": members}:
                return CLASS_REGISTRY[name](
                    **{key: restored(member) for key, member in members.items()}
                )
            case {"kind": "table", "name": name}:
                return spark.read.parquet(f"{path}/{name}")
            case {"kind": encoding, "name": name}:
                return _deserialise_value(encoding, parts[name])
            case list():
                return tuple(map(restored, value))
        return value

    return restored(description)


def _serialise_value(value: np.ndarray | pa.Array | bytes) -> tuple[str, bytes]:
    if isinstance(value, bytes):
        return "bytes", value
    sink = io.BytesIO()
    if isinstance(value, np.ndarray):
        np.save(sink, value, allow_pickle=False)
        return "numpy", sink.getvalue()
    batch = pa.record_batch({"values": value})
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return "arrow", sink.getvalue()


def _deserialise_value(encoding: str, data: bytes) -> np.ndarray | pa.Array | bytes:
    if encoding == "numpy":
        return np.load(io.BytesIO(data), allow_pickle=False)
    if encoding == "arrow":
        return pa.ipc.open_stream(data).read_next_batch()["values"]
    return data
