"""Operators that turn raw documents into a training corpus; each module is one of them."""
