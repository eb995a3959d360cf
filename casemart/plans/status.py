"""Status values for the outcome of a pipeline stage on a file or batch."""

SUCCESS = "success"
FAILED = "failed"
REFUSED = "refused"
