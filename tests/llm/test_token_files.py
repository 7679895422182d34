import os

import numpy as np
from tokenizers import Tokenizer

from arrivalcep.llm.token_files import TokenStream, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["one", None, "", "  blanks \n two  ", "x y <|endoftext|> z", "é中🙂", "long " * 40_000, "one", " lead", "tail "]


def test_files_hold_all_ids_in_order(spark, tmp_path):
    library = Tokenizer.from_file(FILE)
    ids = [7 * k - 20 for k in range(len(TEXTS))]
    rows = [(i, t, 0) for i, t in zip(ids, TEXTS, strict=True)] + [(None, "no id", 1), (ids[0], "~ a repeated id", 1)]
    write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string, start int").repartition(5), f"file://{tmp_path}/out", FILE)
    expected = [library.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    starts = np.cumsum([0, *map(len, expected)])
    found = sorted(read_token_files(spark, f"file://{tmp_path}/out").collect())
    assert [r.doc_id for r in found] == ids
    assert [r.start for r in found] == starts[:-1].tolist()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    stream, whole = TokenStream.open(spark, f"file://{tmp_path}/out"), np.concatenate(expected)
    assert stream.n_ids == len(whole)
    for start, end in ((0, 1), (0, len(whole)), (1, 9), (len(whole) - 5, len(whole)), (3, 3)):
        assert stream.window(start, end).tolist() == whole[start:end].tolist()


def test_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/out", FILE)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    assert TokenStream.open(spark, f"{tmp_path}/out").n_ids == 0
