"""Analyses of shopper view, cart and purchase behavior. They take typed actions and return a lazy DataFrame."""
