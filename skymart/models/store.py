"""Versioned model storage. Each training run gets its own directory, so no model is overwritten."""

import uuid

from pyspark.sql import functions as F

from skymart.models.training import Model
from skymart.schemas import LONG, STRING, TIMESTAMP, struct_of
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import MODEL
from skymart.warehouse.tables import TableSpec

SAVED_MODELS = TableSpec(
    MODEL,
    "saved_models",
    struct_of(name=STRING, version=LONG, folder=STRING, saved_at=TIMESTAMP),
)


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save a model as the next version of `name`, registering it only after the write completes."""
    folder = f"{name}-{uuid.uuid4().hex}"
    model.save(warehouse.path("models", folder))
    registry = warehouse.table(SAVED_MODELS)
    entry = (
        registry.read()
        .filter(F.col("name") == name)
        .agg(
            F.lit(name).alias("name"),
            (F.count("*") + 1).alias("version"),
            F.lit(folder).alias("folder"),
            F.lit(warehouse.clock()).alias("saved_at"),
        )
    )
    registry.append(entry)


def load_model(warehouse: Warehouse, name: str) -> Model:
    """Load the latest saved version of `name`."""
    versions = warehouse.read(SAVED_MODELS).filter(F.col("name") == name)
    latest = versions.orderBy(F.desc("version")).first()
    if latest is None:
        raise LookupError(f"no model named {name!r} has been trained in this warehouse")
    return Model.load(warehouse.path("models", latest.folder))
