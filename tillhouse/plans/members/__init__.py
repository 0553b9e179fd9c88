"""Builders that derive each entity's members from source records (`sightings`) and mapping tables.

A member is identified by `origin` and `src_id`: 'map' with a conformed id, a feed name with that
feed's source key, or 'manual' for members the warehouse adds itself. Every builder returns one row per
member with these two columns and the entity's attributes.
"""
