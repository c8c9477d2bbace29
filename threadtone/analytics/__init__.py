"""Read-only analyses of verdicts, vocabularies, discussions and the job store."""
