"""Batch inference on token sequences with a user-supplied encoder that has start and end heads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.arrays import pad_to
from featuremill.models.network import softmax
from featuremill.operators.matrices import from_matrix, to_matrix
from featuremill.sources.storage import resolve_arrow_path, exists, qualify_path

INPUTS = ["input_ids", "attention_mask", "token_type_ids"]
OUTPUTS = ["start_probs", "end_probs"]

# Attention memory is quadratic in sequence length. Limiting the rows per call keeps the buffers small enough for the
# runtime to reuse, instead of requesting new pages from the OS in every layer.
POSITIONS_PER_CALL = 1024

# Maps the named input matrices of a micro-batch to its start and end logits.
Encoder = Callable[[Mapping[str, np.ndarray]], Sequence[np.ndarray]]


def onnx_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a loader for an ONNX model that takes any of the int64 ``INPUTS`` and outputs start and end logits.

    Each task reads the model file, so ``path`` must be accessible from all executors.
    """
    if not exists(spark, path):
        raise FileNotFoundError(path)
    uri = qualify_path(spark, path)

    def load() -> Encoder:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        file_system, model_path = resolve_arrow_path(uri)
        with file_system.open_input_file(model_path) as model_file:
            session = onnxruntime.InferenceSession(
                model_file.read(), options, providers=["CPUExecutionProvider"]
            )
        input_names = [model_input.name for model_input in session.get_inputs()]
        return lambda inputs: session.run(
            None, {name: inputs[name].astype(np.int64) for name in input_names}
        )

    return load


def _compute_logits(encoder: Encoder, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Compute a batch's start and end logits in micro-batches, each at the batch's full sequence length."""
    inputs = {name: to_matrix(batch[name]) for name in INPUTS}
    n_rows, seq_len = inputs["input_ids"].shape
    step = max(1, POSITIONS_PER_CALL // seq_len)
    outputs = (
        encoder({name: inputs[name][start : start + step] for name in INPUTS})
        for start in range(0, n_rows, step)
    )
    return [np.concatenate(head) for head in zip(*outputs)]


def score_batches(
    batches: DataFrame,
    keep_cols: Sequence[str],
    load_encoder: Callable[[], Encoder],
    length: int,
) -> DataFrame:
    """Run the encoder on each trimmed ``batch_no`` and return ``keep_cols``, ``start_probs`` and ``end_probs``.

    As in training, the softmax covers the batch's full sequence length, including padding. The probabilities are then
    zero-padded to ``length``.
    """

    def score_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for record_batch in record_batches:
            starts = np.flatnonzero(
                np.diff(record_batch["batch_no"].to_numpy(), prepend=-1)
            )
            for start, end in pairwise([*starts, record_batch.num_rows]):
                batch = record_batch.slice(start, end - start)
                probs = [
                    from_matrix(softmax(logits.astype(float)))
                    for logits in _compute_logits(encoder, batch)
                ]
                yield pa.record_batch(
                    [*batch.select(keep_cols).columns, *probs], [*keep_cols, *OUTPUTS]
                )

    schema = batches.select(
        *keep_cols, *(F.lit(None).cast("array<double>").alias(name) for name in OUTPUTS)
    ).schema
    scored_df = (
        batches.select(*keep_cols, "batch_no", *INPUTS)
        .sortWithinPartitions("batch_no")
        .mapInArrow(score_partition, schema)
    )
    return scored_df.select(
        *keep_cols, *(pad_to(F.col(name), length, 0.0).alias(name) for name in OUTPUTS)
    )
