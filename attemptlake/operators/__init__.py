"""DataFrame -> DataFrame steps. None of them writes; ``plans`` does."""
