"""Library tests based on reference SQL, brute-force implementations and round trips."""
