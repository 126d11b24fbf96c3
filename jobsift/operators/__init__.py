"""DataFrame -> DataFrame operators for postings, scoring, digests, the tracker, quality and evidence."""
