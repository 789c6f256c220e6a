"""Worker memory usage during a scan does not grow with the input batch size."""

import tracemalloc

import pyarrow as pa

from needlemill.functions import scanning


def test_batch_is_decoded_incrementally():
    texts = pa.array(["😀" + "x" * 8_000] * 1_000)
    shard = scanning.make_pattern_shard(pa.chunked_array([["😀"]]))
    list(scanning.iter_match_batches(texts[:1], [shard]))
    tracemalloc.start()
    try:
        n_matches = sum(map(len, scanning.iter_match_batches(texts, [shard])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_matches == 1_000
    assert peak_bytes < texts.nbytes / 2


def test_scan_in_shards_yields_dense_matches_in_bounded_batches():
    texts = pa.array(["a" * 1_000] * 2_000)
    shard = scanning.make_pattern_shard(pa.chunked_array([["a"]]))
    sizes = [
        len(batch.flatten())
        for batch in scanning.scan_in_shards(texts, lambda: [shard])
    ]
    assert sum(sizes) == 2_000_000
    assert max(sizes) < 300_000
