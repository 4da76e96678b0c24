"""The corpus jobs, each a function of a session and a data folder."""

from reelforge.llm.exact_dedup import exact_duplicates
from reelforge.llm.licenses import license_scan
from reelforge.llm.mixing import source_mixture
from reelforge.llm.near_dedup import near_duplicates
from reelforge.llm.packing import packed_pieces, packed_sequences
from reelforge.llm.pii import personal_data
from reelforge.llm.topk import nearest_embeddings
from reelforge.llm.toxicity import toxicity_scores
from reelforge.llm.urls import url_verdicts
from reelforge.llm.warc import warc_round_trip

TOPICS = {
    "Crawled pages": [url_verdicts, warc_round_trip],
    "Screening": [toxicity_scores, personal_data, license_scan],
    "Copies and neighbours": [exact_duplicates, near_duplicates, nearest_embeddings],
    "Training input": [source_mixture, packed_pieces, packed_sequences],
}
