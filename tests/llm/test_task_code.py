"""Task code must unpickle without importing this package, which executors may not have installed."""

import io
import pickle

import pytest
from pyspark import cloudpickle

from stewardry.llm import language_model, near_duplicates, repeated_passages


class PackageRejectingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith("stewardry"), f"{module}.{name}"
        return super().find_class(module, name)


@pytest.mark.parametrize(
    "function",
    [
        language_model._make_blocks,
        language_model._leave_one_out_estimates,
        language_model._scores,
        near_duplicates._prefix_postings,
        near_duplicates._compare_within_tiles,
        repeated_passages._make_anchored_blocks,
        repeated_passages._extract_candidate_passages,
        repeated_passages._fingerprint_windows,
        repeated_passages._find_block_repeated_spans,
    ],
)
def test_task_code_unpickles_without_importing_package(function):
    assert callable(
        PackageRejectingUnpickler(io.BytesIO(cloudpickle.dumps(function))).load()
    )
