"""The jobs over tables that arrive as streams, with results that survive restarts."""
