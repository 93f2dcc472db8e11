"""Serialize named NumPy arrays into one compressed blob to shuffle instead of many rows."""

import pickle
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Arrays = dict[str, np.ndarray]

# Number of values sampled to estimate whether a float array has low cardinality.
COMPRESSION_SAMPLE_SIZE = 1024
# Float arrays with more than this fraction of zeros are stored as a bitmap plus non-zero values.
ZERO_FRACTION_THRESHOLD = 0.01


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions with each task so that workers need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def pack(arrays: Arrays) -> bytes:
    """Serialize ``arrays`` with lossless compression."""
    return pickle.dumps({name: _compress(array) for name, array in arrays.items()})


def unpack(packed: bytes) -> Arrays:
    """Deserialize the output of ``pack`` into writable arrays."""
    return {name: _decompress(*parts) for name, parts in pickle.loads(packed).items()}


def take(columns: Arrays, rows: np.ndarray) -> Arrays:
    """Select ``rows`` from every column."""
    return {name: column[rows] for name, column in columns.items()}


def concatenate(tables: Iterable[Arrays]) -> Arrays:
    """Concatenate the rows of one or more tables with the same columns."""
    tables = list(tables)
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def split(columns: Arrays, key: str) -> Iterator[tuple[int, Arrays]]:
    """Group by the integer column ``key`` and yield (value, other columns), keeping row order."""
    value_columns = {name: column for name, column in columns.items() if name != key}
    # Downcast first, because keys of up to 16 bits are sorted in linear time.
    order = np.argsort(_downcast_integers(columns[key]), kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(columns[key][order])) + 1):
        yield int(columns[key][rows[0]]), take(value_columns, rows)


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    return integers.astype(
        np.min_scalar_type(min(int(integers.min()), ~int(integers.max()), -1))
    )


def _compress(array: np.ndarray) -> tuple:
    flat, n_byte_planes = array.ravel(), 1
    if array.dtype.kind not in "biuf" or not array.size:
        return (array,)
    if array.dtype.kind == "f":
        value_mask = (array != 0) | np.signbit(array)
        if np.count_nonzero(value_mask) < (1 - ZERO_FRACTION_THRESHOLD) * array.size:
            return _compress(array[value_mask]), _compress(value_mask)
    if array.dtype.kind == "b":
        flat = np.packbits(flat)
    elif array.dtype.kind == "i":
        flat = _downcast_integers(flat)
        n_byte_planes = flat.itemsize
    elif len(np.unique(sample := flat[-COMPRESSION_SAMPLE_SIZE:])) > len(sample) / 2:
        n_byte_planes = flat.itemsize
    # Byte shuffle: bytes of equal significance are similar and compress better when adjacent.
    raw = flat.view(np.uint8).reshape(-1, n_byte_planes).T.ravel()
    compressed = pa.compress(raw, "zstd", asbytes=True)
    return (
        compressed,
        len(raw),
        n_byte_planes,
        flat.dtype.str,
        array.dtype.str,
        array.shape,
    )


def _decompress(payload: bytes | np.ndarray | tuple, *metadata) -> np.ndarray:
    if not metadata:
        return payload
    if isinstance(payload, tuple):
        values = _decompress(*payload)
        value_mask = _decompress(*metadata[0])
        array = np.zeros(value_mask.shape, values.dtype)
        array[value_mask] = values
        return array
    size, n_byte_planes, stored_dtype, original_dtype, shape = metadata
    raw = np.frombuffer(pa.decompress(payload, size, "zstd"), np.uint8)
    flat = np.stack(raw.reshape(n_byte_planes, -1), axis=1).ravel().view(stored_dtype)
    if np.dtype(original_dtype) == np.bool:
        flat = np.unpackbits(flat, count=np.prod(shape)).view(np.bool)
    return flat.astype(original_dtype, copy=False).reshape(shape)
