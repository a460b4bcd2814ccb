"""Token ids: encoding and decoding, sequence packing, and compressed storage."""
