"""What Python workers keep in memory from one step to the next."""

import weakref
from unittest.mock import MagicMock

from gapstar.llm import byte_bpe, groups, jobs


def test_comparing_documents_frees_the_tokenizer_of_an_earlier_step():
    vocabulary = byte_bpe.vocabulary(byte_bpe.read_vocabulary(jobs.BYTE_BPE_RANKS))
    coder = byte_bpe._coder(vocabulary)
    ids = coder.encode(["the same words"])[0].tolist()
    kept = weakref.ref(coder)
    del coder
    rows = MagicMock()
    groups.compare_blocks(rows, lambda group: None, "node long")
    compare = rows.repartition.return_value.sortWithinPartitions.return_value.mapInPandas.call_args.args[0]
    assert list(compare(iter([]))) == []
    assert kept() is None
    assert byte_bpe._coder(vocabulary).encode(["the same words"])[0].tolist() == ids


def test_token_ids_of_large_texts_stay_with_their_rows(spark):
    texts = [None, *(f"{i} " + "some words " * 60_000 for i in range(4)), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    coded = byte_bpe.round_trip_column(spark, docs["text"], byte_bpe.read_vocabulary(jobs.BYTE_BPE_RANKS))
    found = docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.decoded").collect()
    assert [bytes(row["decoded"]).decode() for row in sorted(found)] == [text or "" for text in texts]
