"""The daily snapshot, the market and employer marts, and the business views on top of them."""
