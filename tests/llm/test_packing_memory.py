import pandas as pd

from spoofscan.llm.packing import in_parts


def test_large_batches_are_handed_over_in_parts():
    batches = [pd.DataFrame({"doc_id": range(7)}), pd.DataFrame({"doc_id": []}), pd.DataFrame({"doc_id": range(7, 9)})]
    parts = [list(p["doc_id"]) for p in in_parts(iter(batches), most=3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8]]
