SELECT line FROM decoded
