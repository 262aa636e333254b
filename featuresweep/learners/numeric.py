"""Array helpers for the learners' tasks."""

import numpy as np
import pyarrow as pa

from featuresweep.functions.scores import PROBABILITY_CLIP


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities, with classes along the first axis."""
    scaled = logits - logits.max(axis=0)
    np.exp(scaled, out=scaled)
    # Sum class by class so that a row's result never depends on the shape of its batch.
    scaled /= sum(scaled)
    return scaled


def true_class_log_probs(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the log of each row's clipped true-class probability, with rows on the second axis."""
    p = softmax(logits)[labels, np.arange(len(labels))]
    return np.log(p.clip(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def shuffle_bytes(values: np.ndarray) -> np.ndarray:
    """Group bytes by their position within each value, which greatly improves compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.copy()


def unshuffle_bytes(shuffled: np.ndarray, dtype: type) -> np.ndarray:
    """Restore the original values from the output of ``shuffle_bytes``."""
    return shuffled.T.ravel().view(dtype)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays into one binary value, avoiding per-element conversion in Spark."""
    sink = pa.BufferOutputStream()
    for array in arrays:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(array), sink)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Return writable copies of the arrays in a ``serialize_arrays`` payload."""
    source, arrays = pa.BufferReader(payload), []
    while source.tell() < source.size():
        arrays.append(pa.ipc.read_tensor(source).to_numpy().copy())
    return arrays
