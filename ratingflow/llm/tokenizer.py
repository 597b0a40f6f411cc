"""Broadcast a tokenizer to the executors."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ratingflow.llm.kernels.encoder import Encoder
from ratingflow.llm.staging import shared
from ratingflow.sources.files import Location


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@contextmanager
def shared_tokenizer(spark: SparkSession, path: str) -> Iterator[Callable[[], Encoder]]:
    """Broadcast a ``tokenizers`` JSON file and yield a function that tasks call to get their encoder.

    The file size depends only on the vocabulary. A path without a scheme is local to the submitting machine.
    The encoder is cached in the broadcast value, so later tasks on the same worker reuse its word cache.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    with shared(spark, {"definition": Location(spark, uri).read_text()}) as broadcast:

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
            return broadcast.value["encoder"]

        yield get_encoder
