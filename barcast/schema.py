"""Column names and constants shared across the package."""

MEASURES = ("high", "low", "open", "close", "volume", "adj_close")
HISTORY_COLUMNS = tuple(f"past_{measure}" for measure in MEASURES)
INPUT_COLUMNS = (*HISTORY_COLUMNS, "open")
SAMPLE_COLUMNS = (*INPUT_COLUMNS, "close")

# Price CSV header: the date, followed by the measures in MEASURES order.
CSV_HEADER_NAMES = ("Date", "High", "Low", "Open", "Close", "Volume", "Adj Close")

SERIES_KEY = ("symbol",)
SUBSETS = ("train", "val", "test")
SPLIT_BOUNDARIES = (0.8, 0.9)
HISTORY_LENGTH = 30
