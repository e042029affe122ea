"""Models trained on the staged posts. Training and scoring are both distributed and run over the full dataset."""
