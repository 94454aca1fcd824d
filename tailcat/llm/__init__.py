"""Operations of a training-data pipeline: deduplication, decontamination, quality, packing and storage of text."""
