"""Test that checksum pruning skips only ranges that cannot affect the validation result."""

import pytest

from keyferry.catalog import MARKER_ID
from keyferry.operators.checksums import prune_matching_ranges
from keyferry.operators.documents import parse_documents
from keyferry.plans.validate import validate
from keyferry.sources.inputs import Inputs
from tests.support.results import assert_results_equal, rows, run_reference_query
from tests.support.tables import write_inputs


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_validation_with_checksum_pruning_matches_full_validation(
    request, spark, tmp_path, folder
):
    inputs = Inputs(spark, request.getfixturevalue(folder))
    result = validate(
        inputs.source, parse_documents(inputs.documents()), str(tmp_path), screen=True
    )
    assert_results_equal(
        result.checks, run_reference_query(inputs.folder, "validation_report")
    )


def test_pruning_keeps_only_ranges_with_mismatches_invalid_documents_or_marker(
    spark, tmp_path
):
    matching_doc = '{"customer_id":1,"status":null,"total_amount":null,"created_at":null,"updated_at":null}'
    documents = {
        1: matching_doc,
        10_000: '{"customer_id":1}',
        10_001: matching_doc,
        20_000: matching_doc,
        MARKER_ID: matching_doc,
    }
    folder = write_inputs(
        tmp_path,
        src_orders=[
            (row_id, 1, None, None, None, None) for row_id in [-(2**63), *documents]
        ],
        target_docs=[("orders", *document) for document in documents.items()],
    )
    inputs = Inputs(spark, folder)
    source_df, target_df = prune_matching_ranges(
        inputs.source.rows(), parse_documents(inputs.documents())
    )
    assert rows(target_df, "id") == [(10_000,), (10_001,), (MARKER_ID,)]
    assert rows(source_df, "id") == [(-(2**63),), *rows(target_df, "id")]
