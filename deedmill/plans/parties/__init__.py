"""Analysis of document parties (people and companies): name variants, identities and origins."""
