import numpy as np
import pytest

from paywarden.functions import histograms

WIDTHS = [2, 64, 256, 1, 5, 64]


def test_bundles_low_and_high_cardinality_features_into_shared_passes():
    bins_per_feature = [2, *[64] * 7, 2, 2, 2, 64, 64]
    for max_bins, expected_passes in [(0, 13), (128, 9), (8_192, 5)]:
        groups = histograms.bundles(bins_per_feature, max_bins)
        assert len(groups) == expected_passes and sorted(sum(groups, [])) == list(
            range(13)
        )


@pytest.mark.parametrize("room", [0, 600, 40_000, 400_000])
@pytest.mark.parametrize(
    ("splits", "nodes"), [({}, [1]), ({1: (1, 20), 2: (2, 255), 3: (4, 1)}, [5, 6, 4])]
)
def test_bundled_histograms_match_per_feature_histograms(room, splits, nodes):
    rng, blocks = np.random.default_rng(1), []
    expected = np.zeros((len(nodes), 2, len(WIDTHS), 2, max(WIDTHS)))
    for label in (0, 1, 0):
        bins = rng.integers(WIDTHS, size=(500, len(WIDTHS))).astype(np.uint8)
        counts = rng.integers(1, 256, 500).astype(np.uint8)
        margins = rng.normal(size=500)
        blocks.append((label, bins.T, counts, margins))
        for row_bins, count, margin in zip(bins.tolist(), counts.tolist(), margins):
            node, sign = 1, 2 * label - 1
            while node in splits:
                feature, split_bin = splits[node]
                node = 2 * node + (row_bins[feature] > split_bin)
            residual = 4 * sign / (1 + np.exp(2 * sign * margin))
            for feature, bin_no in enumerate(row_bins if node in nodes else []):
                expected[nodes.index(node), :, feature, label, bin_no] += (
                    count,
                    count * residual,
                )
    (actual,) = histograms.tally(blocks, splits, nodes, WIDTHS, room, is_first=False)
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
