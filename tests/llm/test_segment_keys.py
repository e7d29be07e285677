"""Similar sets share an index key, also when their shingles lie in the worst segments."""

import numpy as np

from logsift.llm import jaccard_join


def keys(shingles):
    band = int(np.searchsorted(jaccard_join.band_starts(85), len(shingles), "right")) - 1
    return {int(k) for b in (band, band + 1) for k in jaccard_join.segment_keys(shingles, b, 85)}


def test_no_similar_pair_is_without_a_common_key():
    rng, tried = np.random.default_rng(0), 0
    with np.errstate(over="ignore"):
        for _ in range(6000):
            union = int(rng.integers(12, 60))
            apart = int(0.15 * union)
            band = int(np.searchsorted(jaccard_join.band_starts(85), union - rng.integers(0, apart + 1), "right")) - 1
            plan = jaccard_join.scheme(band, 85)
            # Differences spoil as many segments as they can, and what is common lies in these segments too.
            spoilt = rng.permutation(np.repeat(np.arange(plan.segments), 1 + (np.arange(plan.segments) < plan.neighbourhoods)))
            if len(spoilt) < apart or not apart:
                continue
            segment = np.concatenate([rng.choice(np.unique(spoilt[:apart]), union - apart), spoilt[:apart]])
            shingles = rng.integers(1, 2**62 // plan.segments, union).astype(np.uint64) * np.uint64(plan.segments) + segment.astype(np.uint64)
            common, cut = union - apart, union - int(rng.integers(0, apart + 1))
            a, b = np.unique(shingles[:cut]), np.unique(np.concatenate([shingles[:common], shingles[cut:]]))
            if 100 * common >= 85 * union:
                tried += 1
                assert keys(a) & keys(b)
    assert tried > 3000
