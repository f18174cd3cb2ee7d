"""Stand-ins for a chat model, made up for the tests (no real model is called)."""

from __future__ import annotations

import hashlib
import json
import time

from enrichflow.functions.text import DEFAULT_PROMPT_TEMPLATE, PROMPT_PLACEHOLDER


def items_of(prompt: str, template: str = DEFAULT_PROMPT_TEMPLATE) -> list[str]:
    prefix, suffix = template.split(PROMPT_PLACEHOLDER)
    return json.loads(prompt[len(prefix): len(prompt) - len(suffix) if suffix else None])


def record(item: str) -> dict:
    return {"item": item, "nome": item.upper(), "marca": None, "tamanho": "1un",
            "produto_base": item.split(" ")[0], "categoria": "Alimento", "comestivel": "SIM"}


class GoodModel:
    """Answers every item validly."""

    def __call__(self):
        def call(prompt: str, max_tokens: int) -> str:
            return json.dumps([record(i) for i in items_of(prompt)], ensure_ascii=False)
        return call


class FaultyModel:
    """Picks a fault from the first MD5 digit of the batch's first item."""

    def __call__(self):
        def call(prompt: str, max_tokens: int) -> str:
            items = items_of(prompt)
            digit = hashlib.md5(items[0].encode("utf-8")).hexdigest()[0]
            recs = [record(i) for i in items]
            if digit in "01":
                raise RuntimeError("HTTP 500: upstream error")
            if digit in "23":
                return "```json\n" + json.dumps(recs) + "\n```"
            if digit in "45":
                return json.dumps(recs)[:-5]
            if digit in "67":
                recs[0]["item"] = recs[0]["item"].upper() + "."
                return json.dumps(recs)
            if digit in "89":
                return "Segue a resposta: " + json.dumps(recs)
            return json.dumps(recs[1:])
        return call


class RefusingModel:
    """Fails every call."""

    def __call__(self):
        def call(prompt: str, max_tokens: int) -> str:
            raise RuntimeError("HTTP 503: out of service")
        return call


class BusyModel:
    """Refuses calls for some seconds after its first one, then answers validly."""

    def __init__(self, seconds: float):
        self.seconds = seconds

    def __call__(self):
        answer = GoodModel()()
        first = []

        def call(prompt: str, max_tokens: int) -> str:
            first.append(time.monotonic())
            if time.monotonic() < first[0] + self.seconds:
                raise RuntimeError("HTTP 429: busy")
            return answer(prompt, max_tokens)
        return call
