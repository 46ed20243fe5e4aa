"""Extract the main text of web pages using gradient-boosted trees over DOM node features."""

from fleetgauge.llm.main_text.extraction import extract_main_text, fit_extractor
from fleetgauge.llm.main_text.layouts import composed_pages

__all__ = ["composed_pages", "extract_main_text", "fit_extractor"]
