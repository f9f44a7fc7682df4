"""Run a corpus job: ``python -m sidelined.llm JOB --data-dir FOLDER``."""

from sidelined.cli import main
from sidelined.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.document_languages,
    jobs.near_duplicate_classes,
    jobs.document_fingerprints,
    jobs.personal_data_spans,
    jobs.source_mix,
    jobs.piece_encodings,
    jobs.export_token_files,
    jobs.archive_pages,
    jobs.similar_embeddings,
)

if __name__ == "__main__":
    main({job.__name__: job for job in JOBS})
