"""DataFrame -> DataFrame operators of the analytics and decision pipeline."""
