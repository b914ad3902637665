"""Store trained label models and their accuracy metrics in the warehouse for later scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.learning.labels import LabelModel, LabelTask
from stewardry.operators.lookup import LookupTable
from stewardry.sources.stored_table import Table, new_label
from stewardry.sources.warehouse import Warehouse


def get_model_card_table(warehouse: Warehouse, task: LabelTask) -> Table:
    """Return the single-row table that describes the task's current model."""
    return warehouse.table("models", task.label)


def _get_votes_table(warehouse: Warehouse, task: LabelTask) -> Table:
    return warehouse.table("models", f"{task.label}_votes")


def publish_model(
    warehouse: Warehouse, model: LabelModel, accuracy_df: DataFrame
) -> None:
    """Save the model. It becomes the task's current version once its model card is written."""
    version = new_label()
    _get_votes_table(warehouse, model.task).overwrite(model.votes.rows, version)
    metadata_cols = {
        "votes_bytes": F.lit(model.votes.size).cast("bigint"),
        "usual_label": F.lit(model.usual_label).cast("string"),
        "usual_share": F.lit(model.usual_share).cast("double"),
    }
    get_model_card_table(warehouse, model.task).overwrite(
        accuracy_df.withColumns(metadata_cols), version
    )


def load(warehouse: Warehouse, task: LabelTask) -> LabelModel:
    """Load the task's current model."""
    version = get_model_card_table(warehouse, task).last_label()
    model_card = get_model_card_table(warehouse, task).read(version).first()
    votes = LookupTable(
        _get_votes_table(warehouse, task).read(version), model_card["votes_bytes"]
    )
    return LabelModel(task, votes, model_card["usual_label"], model_card["usual_share"])
