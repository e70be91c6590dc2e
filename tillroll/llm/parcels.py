"""Batched shuffling of records of a few bytes each, for which Spark's per-row overhead would dominate.

A message is one row whose compressed payload holds all the fixed-size records from one `sender` to one `address`.
Replies preserve the order of the records, so no record ids need to be sent in either direction.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from tillroll.llm.arrays import lengths_to_offsets

MESSAGE_SCHEMA = "sender bigint, address bigint, payload binary"


def build_messages(sender: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Group records by address and build one message per distinct address."""
    order = _argsort_by_address(addresses)
    sorted_addresses = addresses[order].astype(np.int64)
    group_starts = np.flatnonzero(np.diff(sorted_addresses, prepend=-1))
    return _encode_messages(
        [sender] * len(group_starts),
        sorted_addresses[group_starts],
        np.split(records.take(order, axis=0), group_starts)[1:],
    )


def decode_messages(messages: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    """Decompress each message's payload into an array of records."""
    decompressor = zstandard.ZstdDecompressor()
    return [
        np.frombuffer(decompressor.decompress(payload), dtype)
        for payload in messages["payload"].to_pylist()
    ]


def build_replies(
    messages: pa.Table, dtype: np.dtype, handler: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Call `handler` on all records received at one address, and route each record's result back to its sender."""
    received = decode_messages(messages, dtype)
    results = np.split(
        handler(np.concatenate(received)),
        lengths_to_offsets([len(records) for records in received])[1:-1],
    )
    return _encode_messages(
        messages["address"].to_numpy(), messages["sender"].to_numpy(), results
    )


def gather_replies(
    replies: pa.Table, addresses: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Return the results for the records sent to `addresses`, in the original record order."""
    results = np.empty(len(addresses), dtype)
    if len(addresses):
        results[_argsort_by_address(addresses)] = np.concatenate(
            decode_messages(replies.sort_by("sender"), dtype)
        )
    return results


def _argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    # Downcast because NumPy uses radix sort for narrow integers, which is several times faster.
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _encode_messages(
    senders: Sequence[int], addresses: Sequence[int], payloads: Sequence[np.ndarray]
) -> pa.Table:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.table(
        {
            "sender": pa.array(senders, pa.int64()),
            "address": pa.array(addresses, pa.int64()),
            "payload": pa.array(
                [compressor.compress(records.tobytes()) for records in payloads],
                pa.binary(),
            ),
        }
    )
