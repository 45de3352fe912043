"""DataFrame -> DataFrame building blocks of the analyses, reports and models."""
