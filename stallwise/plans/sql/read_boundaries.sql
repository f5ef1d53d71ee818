SELECT sigla AS state, geometry FROM boundaries
