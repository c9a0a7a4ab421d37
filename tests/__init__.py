"""Tests for lakemirror."""
