"""Read and write small JSON artefacts containing model parameters or evaluation metrics."""

import json
import logging

from pyspark.sql import SparkSession

from viewlens.storage import files

log = logging.getLogger(__name__)


def save_json(spark: SparkSession, folder: str, name: str, content: dict) -> None:
    """Write ``<folder>/<name>.json``, failing if the file already exists."""
    files.create_text_file(
        spark, files.join_path(folder, f"{name}.json"), json.dumps(content, indent=2)
    )


def load_json(spark: SparkSession, folder: str, name: str) -> dict:
    """Read ``<folder>/<name>.json``."""
    return json.loads(files.read_text(spark, files.join_path(folder, f"{name}.json")))


def report_quality(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log a model's evaluation metrics and save them to ``<folder>/quality.json``."""
    log.info("Quality of the model in %s: %s", folder, metrics)
    save_json(spark, folder, "quality", metrics)
