"""Jobs that train a classifier on a ``split/label/image`` directory.

Each job writes its model to ``out/model`` as a Parquet table with one row per class, the format that
``evaluate_image_tree`` and ``finetune_head`` accept. See ``read_image_folder`` for the ``escaped`` and
``formats`` parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.models import GRID, LinearHead, head_from_table, head_to_table
from scanprep.operators import scoring, training
from scanprep.operators.evaluation import decode_logits
from scanprep.operators.joins import join_skewed
from scanprep.plans.epochs import LOSS_HISTORY, State, run_epochs, state_after
from scanprep.plans.settings import pin_settings
from scanprep.schemas import STUDY_TABLES
from scanprep.session import materialize, qualify_path
from scanprep.sinks.tables import publish, write_table
from scanprep.sources.images import read_image_folder, filter_valid_images
from scanprep.sources.tables import read_latest_version, create_small_table


def train_classifier(
    spark: SparkSession,
    tree: str,
    out: str,
    balanced: bool = False,
    escaped: bool = False,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Train a classifier on pixel features from the train split and score the val and test splits.

    ``balanced`` weights all classes equally. Predictions use the saved model, reloaded from
    ``out/model``. Writes the predictions and per-class recall to the Parquet tables ``predictions`` and
    ``class_recall``, and returns them joined on ``label``.
    """
    images = read_image_folder(spark, tree, formats, escaped).where(
        F.col("split_name").isin("train", "val", "test")
    )
    examples = materialize(
        filter_valid_images(scoring.model_inputs(images)).select(
            "path", "split_name", "label", "inputs"
        )
    )
    is_train = F.col("split_name") == "train"
    fitted_head = training.fit_head(examples.where(is_train), balanced)
    head = head_from_table(publish(head_to_table(spark, fitted_head), f"{out}/model"))
    return predict_held_out(examples.where(~is_train), head, out)


def predict_held_out(examples: DataFrame, head: LinearHead, out: str) -> DataFrame:
    """Write and return each example's ``predicted_label`` and ``confidence``, and its label's ``class_recall``."""
    decoded = decode_logits(scoring.classify(examples, head))
    columns = [
        "path",
        "split_name",
        "label",
        "predicted_label",
        F.array_max("probs").alias("confidence"),
    ]
    predictions = publish(decoded.select(columns), f"{out}/predictions")
    recall_expr = F.avg(
        (F.col("predicted_label") == F.col("label")).cast("double")
    ).alias("class_recall")
    recall_df = publish(
        predictions.groupBy("label").agg(recall_expr), f"{out}/class_recall"
    )
    return join_skewed(predictions, recall_df, "label").select(
        *predictions.columns, "class_recall"
    )


def finetune_head(
    spark: SparkSession,
    tree: str,
    model: str,
    num_classes: int,
    out: str,
    epochs: int = training.EPOCHS,
    learning_rate: float = training.LEARNING_RATE,
    weight_decay: float = training.WEIGHT_DECAY,
    escaped: bool = False,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Fine-tune a saved linear head with full-batch gradient descent on images of its known classes.

    Checkpoints after each epoch, so an interrupted job resumes from the latest checkpoint. Writes the final
    ``model`` and the CSV table ``loss_history``. Returns the history, one row per epoch (0 is the initial state).
    """
    out = qualify_path(spark, out)
    initial_head = head_from_table(
        read_latest_version(spark, model, STUDY_TABLES["model_head"])
    )
    initial_head.check_fits(num_classes, GRID * GRID)
    hyperparams = {"learning_rate": learning_rate, "weight_decay": weight_decay}
    pin_settings(
        out,
        tree=qualify_path(spark, tree),
        model=qualify_path(spark, model),
        **hyperparams,
    )

    images = read_image_folder(spark, tree, formats, escaped).withColumn(
        "y_true", scoring.index_among(initial_head.classes)
    )
    train_val_images = images.where(
        F.isnotnull("y_true") & F.col("split_name").isin("train", "val")
    )

    def run_epoch(state: State, _: int) -> tuple[training.EpochMetrics, State]:
        metrics, head = training.full_batch_epoch(
            blocks, initial_head._replace(**state), **hyperparams
        )
        return metrics, {"bias": head.bias, "weights": head.weights}

    with training.example_blocks(
        filter_valid_images(scoring.model_inputs(train_val_images))
    ) as blocks:
        history = run_epochs(
            {"bias": initial_head.bias, "weights": initial_head.weights},
            run_epoch,
            epochs,
            out,
        )

    publish(
        head_to_table(spark, initial_head._replace(**state_after(out, epochs))),
        f"{out}/model",
    )
    history_df = create_small_table(spark, history, LOSS_HISTORY)
    write_table(history_df.coalesce(1), f"{out}/loss_history")
    return history_df
