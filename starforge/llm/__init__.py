"""Text operators for building training corpora: language identification,
tokenization, HTML extraction, toxicity and quality scoring,
decontamination and near-duplicate detection."""
