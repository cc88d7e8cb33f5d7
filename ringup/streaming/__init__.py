"""Structured Streaming jobs for the order feed, the POS feed and incoming export files.

Stores send lines days late and may resend them after any delay, and none may be lost or double-counted.
The jobs therefore use no watermark: results depend on which records have arrived, not on arrival time.
"""
