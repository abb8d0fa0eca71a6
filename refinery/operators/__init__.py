"""Reusable DataFrame operators: type conformance, data-quality rules, star-schema builders."""
