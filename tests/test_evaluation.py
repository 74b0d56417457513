"""The share of passages that their own questions find, against an exact search."""

import numpy as np

from promptframe.backends import HashedEmbedder
from promptframe.plans.evaluation import retrieval_evaluation
from promptframe.plans.retrieval import review_index_build


def test_found_passages_agree_with_exact_search(spark, data_root):
    base = f"{data_root}/odd"
    rows = retrieval_evaluation(spark, base).collect()
    index = sorted(review_index_build(spark, base).collect(), key=lambda r: (r.review_id, r.chunk_no))
    texts = {(r.review_id, r.chunk_no): r.page_content for r in index}
    assert len(rows) == len(index) == len({(r.review_id, r.chunk_no) for r in rows})
    usable = [r for r in index if r.norm]
    vectors = np.array([r.embedding for r in usable]) / np.array([r.norm for r in usable])[:, None]
    asked = np.array([HashedEmbedder().embed(r.question) for r in rows])
    scores = np.round(asked @ vectors.T / np.linalg.norm(asked, axis=1)[:, None], 6)
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    exact = np.array([any(usable[i].page_content == texts[r.review_id, r.chunk_no] for i in best) for r, best in zip(rows, nearest)])
    found = np.array([r.found for r in rows])
    assert found[exact].mean() >= 0.9
    assert found[~exact].mean() <= 0.1
