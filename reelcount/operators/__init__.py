"""DataFrame -> DataFrame steps, usable with ``DataFrame.transform``."""
