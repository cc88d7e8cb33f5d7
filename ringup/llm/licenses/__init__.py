"""Detect license notices in text using patience alignment against templates."""

from ringup.llm.licenses.scan import scan_licenses
from ringup.llm.licenses.templates import Template, standard_templates

__all__ = ["Template", "scan_licenses", "standard_templates"]
